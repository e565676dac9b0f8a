"""Shared streaming logic: reading input directories, deduplicating rows, and writing each micro-batch exactly once.

State that depends on the order of a circuit's rows is stored in tables rather than in Spark's keyed state, which
would send all rows of the largest circuit through one task. A micro-batch writes its results first and its state
last, all labelled with its batch id, so a retry reads the previous state and skips the writes already committed.

Deduplication uses stored ids rather than a watermark, which would drop the rows of a late-arriving file.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.scalars import named_columns, text
from millwatch.functions.times import timestamp_literal
from millwatch.session import (
    checkpoint,
    run_concurrently,
    setting,
    create_small_df,
    apply_tuning_defaults,
)
from millwatch.sources.arrivals import DEFAULT_BATCHES, arrival_batches
from millwatch.sources.store import Output, Table
from millwatch.sources.tables import Source, nullify_non_finite

_DEDUP_COLUMNS = ["_source", "_id", "_arrived"]


def read_input_stream(spark: SparkSession, source: Source, input_dir: str) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the source's declared schema."""
    reader = spark.readStream.schema(source.schema).option("recursiveFileLookup", True)
    return nullify_non_finite(reader.parquet(input_dir))


def with_dedup_keys(stream: DataFrame, source: Source) -> DataFrame:
    """Add the key columns the job uses to drop duplicates, however late or out of order they arrive."""
    key_exprs = (
        text(source.name),
        f"array({', '.join(source.identity)})",
        source.arrival,
    )
    return stream.select("*", *named_columns(**dict(zip(_DEDUP_COLUMNS, key_exprs))))


def get_final_flush_label(state_table: Table) -> str:
    """Return the label for flushing buffered rows after the last micro-batch. It is stable across retries."""
    return state_table.last_label().removesuffix(".end") + ".end"


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and checkpoints share one output directory, from which a restart resumes."""

    sources: tuple[Source, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = apply_tuning_defaults(spark)
        self.output = Output(spark, out_dir)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write the results and state of one micro-batch, tagging each write with ``batch_label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result."""

    def finish(self) -> None:
        """Flush the rows buffered to wait for late data. Call only once no more input will arrive."""

    def start(self, *input_dirs: str, **trigger: object) -> StreamingQuery:
        """Start the query with one input directory per source. ``trigger`` defaults to ``availableNow``."""
        stream_df = self.transform(
            *(
                read_input_stream(self.spark, *pair)
                for pair in zip(self.sources, input_dirs, strict=True)
            )
        )
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._take
        )
        writer = writer.option(
            "checkpointLocation", f"{self.output.folder}/stream_progress"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def replay(
        self, data_dir: str, n_batches: int = DEFAULT_BATCHES, finish: bool = True
    ) -> DataFrame:
        """Replay stored tables through the job in arrival order, skipping rows that an earlier replay delivered."""
        input_dirs = [
            f"{self.output.folder}/inbox/{source.name}" for source in self.sources
        ]
        progress_table = self.output.table("replay_progress")
        for _, source_dfs in arrival_batches(
            progress_table, data_dir, self.sources, n_batches
        ):
            write_tasks = (
                partial(df.write.parquet, input_dir, mode="append")
                for df, input_dir in zip(source_dfs, input_dirs)
            )
            run_concurrently(self.spark, *write_tasks)
            # Batches are sized to the cluster's cores, and Spark never coalesces stateful shuffle partitions.
            with setting(
                self.spark,
                "spark.sql.shuffle.partitions",
                str(self.spark.sparkContext.defaultParallelism),
            ):
                query = self.start(*input_dirs)
            query.awaitTermination()
        if not progress_table.exists():
            self.store(self.no_rows(), "empty")
        if finish:
            self.finish()
        return self.result()

    def no_rows(self) -> DataFrame:
        """Return an empty micro-batch."""
        empty_dfs = (
            create_small_df(self.spark, [], source.schema) for source in self.sources
        )
        return self.transform(*empty_dfs).drop(*_DEDUP_COLUMNS)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and store it. Only seen ids within its arrival time range are read."""
        batch_label = f"batch-{batch_id}"
        if _DEDUP_COLUMNS[0] not in batch_df.columns:
            self.store(checkpoint(batch_df), batch_label)
            return
        seen_ids_table = self.output.daily("seen_ids", "_arrived")
        deduped_df = batch_df.distinct()
        daily_ranges = batch_df.groupBy(*named_columns(day="date(_arrived)")).agg(
            *named_columns(first="min(_arrived)", last="max(_arrived)")
        )
        if seen_ids_table.exists() and (range_rows := daily_ranges.collect()):
            days, min_times, max_times = zip(*range_rows)
            is_in_range = f"_arrived BETWEEN {timestamp_literal(min(min_times))} AND {timestamp_literal(max(max_times))}"
            deduped_df = deduped_df.join(
                seen_ids_table.read_days(days).filter(
                    f"{is_in_range} AND batch < {batch_id}"
                ),
                _DEDUP_COLUMNS,
                "left_anti",
            )
        deduped_df = checkpoint(deduped_df)
        run_concurrently(
            self.spark,
            lambda: seen_ids_table.append(
                deduped_df.selectExpr(*_DEDUP_COLUMNS, f"{batch_id}L AS batch"),
                batch_label,
            ),
            lambda: self.store(deduped_df.drop(*_DEDUP_COLUMNS), batch_label),
        )
