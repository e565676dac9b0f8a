"""Check that incremental and streaming results do not depend on batch boundaries or failures and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from millwatch.catalog import jobs
from millwatch.plans import monitoring
from millwatch.sources.store import Output, Table
from millwatch.sources.tables import ASSAYS, PREDICTIONS, READINGS
from millwatch.streaming.labels import FreshLabels, LabelJoin
from millwatch.streaming.statistics import HourlyStats
from tests import plant
from tests.support import assert_same_rows, run_sql, get_sql_by_job

SQL_BY_JOB = get_sql_by_job()

# Maps each job to the table whose second write is made to fail. For multi-table jobs, this is the last one written.
FAILURE_POINTS = {
    "bronze_append": "bronze",
    "silver_upsert": "silver",
    "label_backfill": "labelled_predictions",
    "stream_export_ingest": "ingested_files",
    "stream_latest_state": "latest_state",
    "stream_hourly_stats": "hourly_stats",
    "stream_sliding_stats": "sliding_stats",
    "stream_input_drift": "input_drift",
    "stream_control_charts": "chart_state",
    "stream_fresh_labels": "last_accepted",
    "stream_label_join": "waiting",
    "stream_live_predictions": "history",
}


@pytest.fixture(scope="module")
def after_stops(request, spark, odd_dir, tmp_path_factory):
    """Run each job three times: failing just before a write, failing just after it, and then to completion."""
    original_write = Table._write
    attempts = dict.fromkeys(FAILURE_POINTS, 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    root = tmp_path_factory.mktemp("stops")

    def flaky_write(table, *args):
        name = Path(table.path).parent.name
        path = Path(table.path)
        is_failure_point = (
            path.parent.parent == root and FAILURE_POINTS[name] == path.name
        )
        if is_failure_point:
            attempts[name] += 1
        if not is_failure_point or attempts[name] != 2:
            original_write(table, *args)
        if is_failure_point and attempts[name] in (2, 3):
            raise RuntimeError("stopped by the test")

    def run_job(name):
        for _ in range(2):
            with pytest.raises(Exception, match="stopped by the test"):
                jobs()[name](session, odd_dir, root / name, n_batches=4)
        return jobs()[name](session, odd_dir, root / name, n_batches=2).toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "after_stops" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Table, "_write", flaky_write)
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_failed_job_resumes_without_data_loss_or_duplicates(name, after_stops, odd_dir):
    assert_same_rows(after_stops[name].result(), run_sql(SQL_BY_JOB[name], odd_dir))


@pytest.fixture(scope="module")
def after_growth(request, spark, odd_dir, tmp_path_factory):
    """Run each job on tables missing rows at and long before their latest arrival time, then on the full tables."""
    root = tmp_path_factory.mktemp("growth")
    tables = plant.build_edge_case_tables()
    tables["export_lines"] = [
        line for line in tables["export_lines"] if line[:2] != (6, 2) and line[1] < 40
    ]
    for source in (READINGS, PREDICTIONS, ASSAYS):
        rows, (id_col,) = tables[source.name], source.identity
        tables[source.name] = [
            row for row in rows if row[source.arrival].day % 2 == 0 or row[id_col] % 4
        ]
    partial_dir = plant.write(root / "early", **tables)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def run_job(name):
        jobs()[name](
            session,
            partial_dir,
            root / name,
            **({} if name == "inference_monitor" else {"n_batches": 1}),
        )
        return jobs()[name](session, odd_dir, root / name).toArrow()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "after_growth" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


def test_stream_handles_out_of_order_and_overlapping_files(spark, odd_dir, tmp_path):
    stream = HourlyStats(spark, tmp_path / "out")
    input_dir = str(tmp_path / "inbox")
    for batch_filter in (
        "pmod(reading_id, 3) = 0",
        "pmod(reading_id, 3) < 2",
        "pmod(reading_id, 3) = 2",
    ):
        READINGS.read(spark, odd_dir).filter(batch_filter).write.mode("append").parquet(
            input_dir
        )
        stream.start(input_dir).awaitTermination()
    assert_same_rows(
        stream.result().toArrow(), run_sql(SQL_BY_JOB["stream_hourly_stats"], odd_dir)
    )


def test_metrics_refresh_overwrites_only_changed_daily_partitions(
    spark, odd_dir, tmp_path
):
    tables = plant.build_edge_case_tables()
    cutoff = plant.at(385)
    partial_tables = {
        source.name: [
            row for row in tables[source.name] if row[source.arrival] < cutoff
        ]
        for source in (PREDICTIONS, ASSAYS)
    }
    files_before = set(
        monitoring.inference_monitor(
            spark, plant.write(tmp_path / "early", **partial_tables), tmp_path
        ).inputFiles()
    )
    refreshed_df = monitoring.inference_monitor(spark, odd_dir, tmp_path)
    assert_same_rows(
        refreshed_df.toArrow(), run_sql(SQL_BY_JOB["inference_monitor"], odd_dir)
    )
    assert set() < files_before & set(refreshed_df.inputFiles()) < files_before


def test_retrain_triggers_are_idempotent_and_duration_is_configurable(
    spark, odd_dir, tmp_path
):
    episode_dfs = [
        monitoring.retrain_triggers(spark, odd_dir, tmp_path, hours)
        for hours in (2, 2, 500)
    ]
    trigger_counts = [
        df.filter("triggered_at IS NOT NULL").count() for df in episode_dfs
    ]
    assert trigger_counts[0] > trigger_counts[2] == 0
    assert (
        Output(spark, tmp_path).table("retraining_triggers").read().count()
        == trigger_counts[0]
    )


@pytest.mark.parametrize(
    "job, name",
    [(FreshLabels, "stream_fresh_labels"), (LabelJoin, "stream_label_join")],
)
def test_batches_may_overlap_and_split_tied_arrival_times(
    small_blocks, odd_dir, tmp_path, job, name
):
    stream = job(small_blocks, tmp_path / "out")
    input_dirs = [str(tmp_path / source.name) for source in job.sources]
    for filter_template in (
        "struct({0}, {1}) < struct({2} AS {0}, 500L AS {1})",
        "{0} >= {2} - INTERVAL 5 HOURS",
    ):
        for source, input_dir in zip(job.sources, input_dirs):
            batch_filter = filter_template.format(
                source.arrival, *source.identity, f"TIMESTAMP_NTZ '{plant.at(330)}'"
            )
            source.read(small_blocks, odd_dir).filter(batch_filter).write.mode(
                "append"
            ).parquet(input_dir)
        stream.start(*input_dirs).awaitTermination()
    stream.finish()
    assert_same_rows(stream.result().toArrow(), run_sql(SQL_BY_JOB[name], odd_dir))
