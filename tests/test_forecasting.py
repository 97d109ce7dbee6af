"""Validate forecast models against NumPy least squares and the held-out test period."""

import json

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from gustline.config import ForecastSettings
from gustline.forecasting.examples import EXAMPLE_KEY, MODEL_FEATURES, split_by_time
from gustline.queries import runs
from gustline.queries.definitions import resolve_definition
from gustline.schemas import SchemaError
from tests import rows
from tests.rows import timestamp_at_hour
from tests.support import to_arrow_table, data_dir, run_sql, values

KEY = list(EXAMPLE_KEY)
CUTOFF = ForecastSettings.cutoff


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def examples(folder):
    return run_sql(folder, resolve_definition("labelled_examples")).to_pandas()


@pytest.fixture(scope="module")
def splits(examples):
    """Return (train, test) examples per horizon, with the test set sorted by key."""
    return {
        horizon: (
            group[group.split == "train"],
            group[group.split == "test"].sort_values(KEY),
        )
        for horizon, group in examples.groupby("horizon_h")
    }


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


def to_pandas(result, sort_by=None):
    pdf = to_arrow_table(result).to_pandas()
    return pdf.sort_values(sort_by) if sort_by else pdf


def predict_least_squares(train_pdf, test_pdf, feature_columns=MODEL_FEATURES):
    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[list(feature_columns)]])

    return np.maximum(
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf.label_ms)[0],
        0,
    )


def rmse(predicted, observed):
    return np.sqrt(np.mean((np.asarray(predicted) - np.asarray(observed)) ** 2))


def test_training_labels_precede_cutoff(spark):
    records = [
        {
            "issue_time": timestamp_at_hour(hour),
            "valid_time": timestamp_at_hour(hour + 24),
        }
        for hour in (-1, 0, 23, 24)
    ]
    df = rows.create_df(spark, dict.fromkeys(records[0], "timestamp"), records)
    split_df = split_by_time(df, CUTOFF)
    assert values(split_df, "issue_time") == [
        timestamp_at_hour(-1),
        timestamp_at_hour(24),
    ]
    assert values(split_df, "split", by="issue_time") == ["train", "test"]


@pytest.fixture(scope="module")
def planted(spark):
    return spark.range(2000).selectExpr(
        "24 AS horizon_h",
        "1013 + 8 * sin(id) AS x",
        "id % 7 AS y",
        "31.123D AS constant",
        "2 * x - 3 * y AS echo",
        "cos(id * id) AS noise",
        "0.5D * x - 2 * y - 480 AS label",
    )
