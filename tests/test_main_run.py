"""Tests for the main pipeline and CLI. Ensembles are small to keep the tests fast."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast import cli
from holdfast.settings import RunSettings, TrainingSettings
from tests.support import read_table_rows

SMALL_RUN_SETTINGS = RunSettings(
    TrainingSettings(forest_trees=15, boosting_rounds=4, folds=2)
)


def read_customer_files(data_dir):
    return {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "customer_files")
    }


@pytest.mark.parametrize(
    "values",
    [
        {"training": {"models": ["tree"]}},
        {"training": {"fold": 3}},
        {"limits": {"high": 0.1}},
        {"plan_customers": 0},
    ],
)
def test_invalid_settings_are_rejected_on_load(values):
    with pytest.raises(ValueError):
        RunSettings.from_dict(values)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["job", "nothing", "data"], "no job 'nothing'"),
        (["job", "risk_summary", "data", "--count", "3"], "takes no"),
    ],
)
def test_invalid_command_exits_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(arguments)
