"""Check that table writes are atomic and reruns are idempotent."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from millwatch.session import get_shared_dir, create_small_df
from millwatch.sources import store
from millwatch.sources.store import Output
from tests.plant import at


def rows(spark, *pairs):
    return create_small_df(
        spark,
        [(key, at(24 * (key // 10)), value) for key, value in pairs],
        "key int, ts timestamp_ntz, value string",
    )


def read_sorted_rows(table):
    return sorted(table.read().select("key", "value").collect())


@pytest.fixture(params=["whole", "daily"])
def table(request, spark, tmp_path):
    output = Output(spark, tmp_path / "folder with spaces")
    return output.table("t") if request.param == "whole" else output.daily("t", "ts")


def test_append_is_idempotent_per_label(spark, table):
    for label, key in (("a", 1), ("b_1", 2), ("a", 3), ("", 4)):
        table.append(rows(spark, (key, "x")), label)
    assert read_sorted_rows(table) == [(1, "x"), (2, "x"), (4, "x")]
    assert table.has("a") and not table.has("c") and table.last_label() == "b_1"


def test_upsert_updates_existing_keys_and_append_new_skips_them(spark, table):
    table.upsert(rows(spark, (1, "old"), (2, "old"), (11, "old")), ["key"])
    table.upsert(rows(spark, (2, "new"), (21, "new")), ["key"])
    table.append_new(rows(spark, (1, "ignored"), (3, "added")), ["key"])
    assert read_sorted_rows(table) == [
        (1, "old"),
        (2, "new"),
        (3, "added"),
        (11, "old"),
        (21, "new"),
    ]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(rows(spark, (1, "old")))
    failing_df = (
        rows(spark, (1, "new"))
        .repartition(2)
        .selectExpr("key", "ts", "string(raise_error(value)) AS value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert read_sorted_rows(table) == [(1, "old")]
    table.replace(rows(spark, (2, "new")), "second")
    assert read_sorted_rows(table) == [(2, "new")]
    written_dirs = {str(directory) for directory in Path(table.path).glob("[0-9]*")}
    (active_dir,) = written_dirs - set(table.superseded())
    assert len(written_dirs) > 1 and all(
        Path(active_dir).name in path for path in table.read().inputFiles()
    )


def test_empty_table_preserves_schema_and_missing_table_raises(spark, table):
    with pytest.raises(FileNotFoundError, match="folder with spaces"):
        table.read()
    table.append(rows(spark, (1, "x")))
    empty_df = table.replace(rows(spark))
    assert empty_df.dtypes == rows(spark).dtypes and empty_df.isEmpty()


def test_upsert_rewrites_only_affected_daily_partitions(spark, tmp_path):
    table = Output(spark, tmp_path).daily("t", "ts")
    files_before = set(
        table.replace(rows(spark, (1, "a"), (11, "b"), (21, "c"))).inputFiles()
    )
    table.upsert(rows(spark, (12, "d")), ["key"])
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert table.superseded() == []
    assert read_sorted_rows(Output(spark, tmp_path).table("t")) == [
        (1, "a"),
        (11, "b"),
        (12, "d"),
        (21, "c"),
    ]


def test_appends_are_compacted_to_limit_directory_count(spark, table, monkeypatch):
    monkeypatch.setattr(store, "_MERGED_AT_ONCE", 3)
    dir_counts = []
    for key in range(10):
        table.append(rows(spark, (key, "x")), f"batch-{key}")
        dir_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    table.append(rows(spark, (0, "again")), "batch-0")
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert read_sorted_rows(table) == [(key, "x") for key in range(10)]


def test_file_listing_does_not_grow_with_write_history(spark, tmp_path, monkeypatch):
    table = Output(spark, tmp_path).daily("t", "ts")
    listed_names = []
    original_names = store.Table._names
    table.append(rows(spark, (1, "first")))
    monkeypatch.setattr(
        store.Table,
        "_names",
        lambda *args: listed_names.extend(names := original_names(*args)) or names,
    )
    for n_writes in (10, 10_000):
        manifest = table._manifest()
        for version in range(manifest.number + 1, n_writes + 1):
            (tmp_path / "t" / f"{version:010d}_past").mkdir()
            (tmp_path / f"t/_manifests/{version}.json").write_text(
                json.dumps(manifest._asdict() | {"number": version})
            )
        listed_names.clear()
        table.upsert(rows(spark, (1, str(n_writes))), ["key"])
        assert (
            len(listed_names) == 1
            and table._manifest().number == n_writes + 1
            and read_sorted_rows(table) == [(1, str(n_writes))]
        )


def test_output_defaults_to_shared_directory(spark):
    first_dir = Output(spark).folder
    second_dir = Output(spark).folder
    assert first_dir != second_dir and second_dir.startswith(get_shared_dir(spark))


def test_cluster_requires_configured_shared_directory():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs://lake/shared/"}
    )
    assert Output(mock_session).folder.startswith(
        "hdfs://lake/shared/output-"
    ) and checkpoint_dirs == ["hdfs://lake/shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Output(SimpleNamespace(sparkContext=mock_context, conf={}))
