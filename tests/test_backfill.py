"""Tests for settings files, retries, the run log and backfilling past weeks."""

import json
import os
from dataclasses import replace
from datetime import date

import pytest
from quayside.plans import journal
from quayside.plans.backfill import backfill
from quayside.plans.weekly import WeeklyRun
from quayside.settings import Settings
from tests.support.builders import make_extract
from tests.support.compare import values

TODAY = date(2027, 1, 7)

SETTINGS_TOML = """
[folders]
data = "data"
landing = "landing"
output = "out"

[lists]
allowlist = "missions.txt"

[rules]
customer_code = "OURS"
file_prefix = "SHIP_"
file_suffix = ".txt"
"""


def attempts(run: WeeklyRun, step: str) -> list[tuple]:
    return values(run.entries().filter(f"step = '{step}'"), "attempt", "exit_code")


def test_distinguishes_storage_errors_from_other_spark_errors(spark, tmp_path):
    (tmp_path / "cut.parquet").write_bytes(b"PAR1 made up to be cut off")
    actions = {
        lambda: spark.read.parquet(f"{tmp_path}/nowhere"): True,
        lambda: spark.read.schema("a int")
        .parquet(f"{tmp_path}/cut.parquet")
        .collect(): True,
        lambda: spark.range(1).select("absent"): False,
    }
    for action, expected in actions.items():
        with pytest.raises(journal.SPARK_ERRORS) as exc_info:
            action()
        assert journal.is_storage_error(exc_info.value) == expected
