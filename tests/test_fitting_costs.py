"""Tests for scan, cache and shuffle behaviour when training tree models."""

import threading
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from gustline import session
from gustline.config import ForecastSettings, TreeSettings
from gustline.forecasting.examples import filter_train_examples
from gustline.plans import training
from gustline.plans.dataset import Dataset
from gustline.sources.tables import Table
from tests import awkward
from tests.support import Stopped, get_physical_plan, values

STUMPS = TreeSettings(tree_count=1, max_depth=1, feature_share=1.0)
SETTINGS = ForecastSettings(forest=STUMPS, boosted=STUMPS)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def examples(spark, folder):
    return Dataset(spark, folder).examples()


@pytest.fixture
def fits(monkeypatch):
    """Record whether each fit reads cached vectors and how many fits are active when it starts."""
    records, active_uids = [], set()

    def spy_on(original_fit):
        def fit_spy(estimator, vectors_df):
            active_uids.add(estimator.uid)
            is_cached = "InMemoryTableScan" in get_physical_plan(vectors_df)
            records.append(
                SimpleNamespace(is_cached=is_cached, running=len(active_uids))
            )
            try:
                return original_fit(estimator, vectors_df)
            finally:
                active_uids.remove(estimator.uid)

        return fit_spy

    for estimator_cls in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(estimator_cls, "fit", spy_on(estimator_cls.fit))
    return records


@pytest.fixture
def prediction_plans(monkeypatch):
    plans, original_write = [], Table._write

    def write_spy(table, df, *args, **kwargs):
        if "predicted_ms" in df.columns:
            plans.append(get_physical_plan(df))
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", write_spy)
    return plans


def test_model_families_share_cached_vectors_and_write_predictions_without_shuffle(
    warehouse, examples, fits, prediction_plans
):
    training.train_and_compare(warehouse, examples, SETTINGS)
    assert [fit.is_cached for fit in fits] == [True] * 6
    assert ["Exchange" in plan for plan in prediction_plans] == [False] * 3


def test_jobs_within_cache_capacity_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)

    def job():
        with session.cache_reserved(spark, session.cache_capacity(spark) // 2):
            barrier.wait()

    assert session.cache_capacity(spark) > 10**8
    with pytest.raises(Stopped), session.cache_reserved(spark, 10**6):
        raise Stopped
    session.run_concurrently(spark, job, job)
