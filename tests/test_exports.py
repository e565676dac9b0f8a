"""Tests for loading CSV files from a path. The files are synthetic and intentionally contain malformed values."""

from datetime import datetime

import pytest

from millwatch.columns import PH_COL
from millwatch.operators.charts import SHEWHART_COLUMNS
from millwatch.plans.ingest import csv_load_files
from millwatch.session import create_small_df
from millwatch.sources.store import Output


def evaluate(spark, build_expr, inputs):
    df = create_small_df(spark, [(value,) for value in inputs], "text string")
    return dict(df.selectExpr("text", build_expr("text")).collect())


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "circuit7_may.csv").write_text(
        "\ufeffdate,Ore Pulp pH,Shift Note\r\n"
        '2024-05-06 00:00:40,"9,5","a, b"\r\nnever,x,\r\n\r\n2024-05-06 00:00:20,9.25\r\n',
        encoding="utf-8",
    )
    (export_dir / "other.csv").write_text(
        'Ore Pulp pH,date\n"10,1",2024-05-01 12:00:00\n'
    )
    return export_dir


def test_parses_each_file_with_its_own_header_and_writes_in_time_order(
    spark, exports, tmp_path
):
    csv_load_files(spark, exports, tmp_path / "out", circuit_id=3)
    output_df = Output(spark, tmp_path / "out").table("typed_exports").read()
    assert output_df.select(
        "circuit_id", "line_no", "ts", PH_COL, "extra_columns"
    ).collect() == [
        (3, 1, datetime(2024, 5, 1, 12), 10.1, {}),
        (7, 4, datetime(2024, 5, 6, 0, 0, 20), 9.25, {"Shift Note": None}),
        (7, 1, datetime(2024, 5, 6, 0, 0, 40), 9.5, {"Shift Note": "a, b"}),
        (7, 2, None, None, {"Shift Note": ""}),
    ]


def test_file_not_found_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        csv_load_files(spark, tmp_path / "nowhere.csv")
