"""Jobs that fit models on the training period, register them and score the test period."""

from __future__ import annotations

import uuid
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame

from gustline.config import HORIZONS, MODEL_FAMILIES, ForecastSettings
from gustline.forecasting import selection, studies
from gustline.forecasting.examples import filter_test_examples, filter_train_examples
from gustline.forecasting.models import (
    at_horizon,
    by_horizon,
    fit_models,
    fit_potential_models,
    horizons_of,
    predict,
    predict_twice,
)
from gustline.forecasting.registry import ModelRegistry
from gustline.forecasting.trees import shared_vectors
from gustline.functions.sql import literal, to_aliased_columns, is_in, case_by_horizon
from gustline.functions.statistics import mae, rmse
from gustline.plans.scoring import write_version
from gustline.session import map_concurrently
from gustline.sources.tables import save
from gustline.sources.warehouse import Warehouse


def train_speed_models(
    warehouse: Warehouse,
    examples: DataFrame,
    family: str,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train one model family, register it as a new version and return its test predictions."""
    models = fit_models(
        filter_train_examples(examples, settings.cutoff), family, settings
    )
    ModelRegistry(warehouse.models).register(models, settings.cutoff)
    return predict(models, filter_test_examples(examples, settings.cutoff))


def train_potential_models(
    warehouse: Warehouse,
    examples: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train and register models on energy potential labels, and return their test predictions."""
    models = fit_potential_models(filter_train_examples(examples, settings.cutoff))
    ModelRegistry(warehouse.models).register(
        models, settings.cutoff, target="potential_wm2"
    )
    return predict(models, filter_test_examples(examples, settings.cutoff))


def train_and_compare(
    warehouse: Warehouse,
    examples: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train and register each model family as a new version, and rank them on the same test set.

    Test predictions and metrics are partitioned by version; earlier versions are not modified.
    Fails if a model's predictions change after a save/load round trip. Returns the new metrics.
    """
    registry = ModelRegistry(warehouse.models)
    test = filter_test_examples(examples, settings.cutoff)
    train = filter_train_examples(examples, settings.cutoff).filter(
        is_in("horizon_h", horizons_of(test))
    )
    label_stats = studies.summarize_labels(train).collect()
    train_count = case_by_horizon(
        {row.horizon_h: literal(row.train_count) for row in label_stats}, "bigint"
    )
    mean_label = case_by_horizon(
        {row.horizon_h: literal(row.mean_label) for row in label_stats}
    )

    def train_and_evaluate(family: str) -> tuple[int, DataFrame]:
        models = fit_models(train, family, settings)
        version = registry.register(models, settings.cutoff)
        predictions = predict_twice(models, registry.load(version), test).selectExpr(
            "*", "label AS label_ms", "prediction AS predicted_ms"
        )
        stored = write_version(
            warehouse.test_predictions.without_rebalancing(), predictions, version
        )
        return version, stored.groupBy("horizon_h").agg(
            *to_aliased_columns(
                model_version=f"{version:d}L",
                model_family=literal(family),
                train_count=train_count,
                test_count="count(*)",
                rmse_ms=rmse("predicted_ms - label_ms"),
                mae_ms=mae("predicted_ms - label_ms"),
                baseline_rmse_ms=rmse(f"{mean_label} - label_ms"),
            )
        )

    with shared_vectors(*by_horizon(train)):
        by_version = dict(
            map_concurrently(
                warehouse.spark, train_and_evaluate, MODEL_FAMILIES
            ).values()
        )
    metrics = reduce(DataFrame.unionByName, by_version.values()).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY horizon_h ORDER BY rmse_ms, model_family) AS error_rank",
    )
    return warehouse.training_metrics.overwrite_partitions(metrics).read_partitions(
        by_version
    )


def tune_depths(
    warehouse: Warehouse,
    examples: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Tune tree depth at the shortest horizon on training data only; return validation errors.

    Each tuning run writes its validation predictions and best settings to a separate directory.
    """
    run_dir = warehouse.tuning / uuid.uuid4().hex
    train = at_horizon(filter_train_examples(examples, settings.cutoff), min(HORIZONS))
    predictions = selection.depth_trials(train, settings)
    trials = save(predictions, run_dir / "predictions", "model_family", rebalance=False)
    ranked = save(selection.rank_depths(trials), run_dir / "errors")
    best = ranked.filter("is_best").select("model_family", "max_depth").collect()
    (run_dir / "chosen_settings.json").write_json(
        {
            family: asdict(replace(settings.trees(family), max_depth=depth))
            for family, depth in best
        }
    )
    return ranked
