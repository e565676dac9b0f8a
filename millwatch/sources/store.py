"""Parquet output tables with atomic commits and idempotent writes.

Every write goes to a new subdirectory of the table and becomes visible only once a new manifest references it. A
manifest lists only the active subdirectories, and appends are compacted as they accumulate, so the cost of a write
stays roughly constant. Existing files are never modified or deleted. A write may carry a label, such as a batch
number or run date, as an idempotency key: a second write with the same label is skipped. Concurrent writers to the
same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwatch.session import run_concurrently, new_scratch_path, create_small_df

N_BUCKETS = 64

_PARTITION_COLUMN = "stored_part"
_MERGED_AT_ONCE = 16
_WIDE_TABLE_THRESHOLD = 100
_LARGE_PAGE_ROWS = 1 << 19


class _Manifest(NamedTuple):
    """Table snapshot after a commit. ``parts`` maps each partition to its (subdirectory, compaction level) pairs."""

    number: int = 0
    label: str = ""
    schema: dict | None = None
    parts: dict[str, list[tuple[str, int]]] = {}

    def crowded(self) -> dict[str, list[tuple[str, int]]]:
        """Select subdirectories to compact. Only those at the same level are merged, to limit write amplification."""
        candidates = {
            partition: entries[-_MERGED_AT_ONCE:]
            for partition, entries in self.parts.items()
        }
        return {
            partition: entries
            for partition, entries in candidates.items()
            if len(entries) == _MERGED_AT_ONCE and entries[0][1] == entries[-1][1]
        }


def _writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.option("compression", "zstd").option(
        "parquet.writer.version", "v2"
    )
    # IDs and timestamps mostly increase in regular steps. Without a dictionary, Parquet delta-encodes them.
    for name, dtype in rows.dtypes:
        if dtype in ("bigint", "timestamp_ntz"):
            writer = writer.option(f"parquet.enable.dictionary#{name}", False)
    # Wide tables hold hundreds of high-cardinality features; attempting dictionary encoding doubles the write time.
    return writer.option(
        "parquet.enable.dictionary", len(rows.columns) < _WIDE_TABLE_THRESHOLD
    )


def _plain_encoding_options(columns: Sequence[str]) -> dict[str, str | int]:
    """Return plain-encoding options, since delta and dictionary encoding hide repeated sequences from the compressor."""
    page_options = {
        "parquet.page.row.count.limit": _LARGE_PAGE_ROWS,
        "parquet.page.size": 8 * _LARGE_PAGE_ROWS,
    }
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": False for name in columns
    }
    return (
        page_options | dictionary_options | {"parquet.writer.version": "v1"}
        if columns
        else {}
    )


class Table:
    """An unpartitioned table that is appended to or overwritten in full.

    ``recurring`` lists columns in which long sequences of values repeat. It affects only file size.
    """

    def __init__(self, spark: SparkSession, path: str, recurring: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.recurring = recurring
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._is_committed(1)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label == self.last_label() or self._files.exists(
            self._at(f"_labels/{label}")
        )

    def last_label(self) -> str:
        """Return the most recently committed label."""
        return self._manifest().label

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        self._write(rows, "append", label)

    def append_new(self, rows: DataFrame, keys: Sequence[str], label: str = "") -> None:
        """Append only the rows whose keys are not already in the table."""
        self.append(
            rows.join(self.stored_near(rows), list(keys), "left_anti").select(
                rows.columns
            ),
            label,
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str], label: str = "") -> None:
        """Insert rows, replacing existing rows with the same keys. Evaluates ``updates`` more than once."""
        unchanged = self.stored_near(updates).join(
            updates.select(*keys), list(keys), "left_anti"
        )
        self.replace_parts(updates.unionByName(unchanged), label)

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Apply ``combine`` to the union of ``updates`` and the affected partitions, and write the result back."""
        self.replace_parts(
            combine(
                self.stored_near(updates).select(updates.columns).unionByName(updates)
            ),
            label,
        )

    def replace_parts(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite only the partitions that ``rows`` belong to."""
        self._write(rows, "parts", label)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the whole table and return it as read back from storage."""
        self._write(rows, "replace", label)
        return self.read()

    def read(self, empty_as: StructType | str | None = None) -> DataFrame:
        """Read the table. If it doesn't exist yet, return an empty DataFrame with schema ``empty_as``, or raise if unset."""
        return self._read(lambda partition: True, empty_as)

    def stored_near(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` would be written to."""
        return self.read(empty_as=rows.schema)

    def superseded(self) -> list[str]:
        """List the subdirectories that the latest manifest no longer references, for the site's retention policy."""
        manifest = self._manifest()
        active_dirs = {
            folder.partition("/")[0]
            for entries in manifest.parts.values()
            for folder, _ in entries
        }
        written_dirs = [
            name
            for name in self._names("[0-9]*")
            if int(name.partition("_")[0]) <= manifest.number
        ]
        return [
            f"{self.path}/{name}" for name in written_dirs if name not in active_dirs
        ]

    def _at(self, name: str) -> object:
        return self._to_path(f"{self.path}/{name}")

    def _names(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._at(pattern)) or []
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def _is_committed(self, number: int) -> bool:
        return self._files.exists(self._at(f"_manifests/{number}.json"))

    def _manifest(self) -> _Manifest:
        """Read the latest manifest. Versions are consecutive, so binary search finds it without a directory listing."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Manifest()
        next_version = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda number: not self._is_committed(number),
        )
        stream = self._files.open(self._at(f"_manifests/{next_version - 1}.json"))
        try:
            return _Manifest(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _read(
        self, partition_filter: Callable[[str], bool], empty_as: StructType | str | None
    ) -> DataFrame:
        manifest = self._manifest()
        schema = StructType.fromJson(manifest.schema) if manifest.number else empty_as
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._scan(
            schema,
            (
                entries
                for partition, entries in manifest.parts.items()
                if partition_filter(partition)
            ),
        )

    def _scan(
        self, schema: StructType | str, parts: Iterable[list[tuple[str, int]]]
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for entries in parts for folder, _ in entries]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _save(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write rows to a new subdirectory and return the relative path of each partition written."""
        _writer(rows).options(**_plain_encoding_options(self.recurring)).parquet(
            f"{self.path}/{folder}"
        )
        return {"": folder}

    def _write(self, rows: DataFrame, mode: str, label: str) -> None:
        if not all(character.isalnum() or character in "-_." for character in label):
            raise ValueError(
                f"A label holds only letters, digits, '-', '_' and '.', unlike {label!r}"
            )
        if label and self.has(label):
            return
        manifest = self._manifest()
        if label and manifest.label:
            self._files.createNewFile(self._at(f"_labels/{manifest.label}"))
        manifest = manifest._replace(
            label=label or manifest.label,
            parts={} if mode == "replace" else manifest.parts,
        )
        manifest = self._commit(
            manifest, rows, keep=slice(None if mode == "append" else 0)
        )
        while to_compact := manifest.crowded():
            compacted = self._scan(rows.schema, to_compact.values()).hint("rebalance")
            compaction_levels = {
                partition: entries[0][1] + 1
                for partition, entries in to_compact.items()
            }
            manifest = self._commit(
                manifest, compacted, slice(-_MERGED_AT_ONCE), compaction_levels
            )

    def _commit(
        self,
        before: _Manifest,
        rows: DataFrame,
        keep: slice,
        compaction_levels: dict[str, int] | None = None,
    ) -> _Manifest:
        """Write rows and commit a new manifest. ``keep`` selects the existing entries each written partition retains."""
        version = before.number + 1
        partitions = dict(before.parts)
        for partition, folder in self._save(
            rows, f"{version:010d}_{uuid.uuid4().hex[:8]}"
        ).items():
            partitions[partition] = [
                *partitions.get(partition, [])[keep],
                (folder, compaction_levels[partition] if compaction_levels else 0),
            ]
        manifest = _Manifest(version, before.label, rows.schema.jsonValue(), partitions)
        temp_path = self._at(f"_manifests/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(manifest._asdict()).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(f"_manifests/{version}.json")):
            raise OSError(f"Could not finish a write to {self.path}")
        return manifest


class DatePartitionedTable(Table):
    """A table partitioned by the date of one column, so that an update rewrites only the affected partitions.

    With a ``key``, each day is further split into ``N_BUCKETS`` hash buckets on that column. A row must never move
    between partitions, so both columns must be immutable or part of its primary key. Narrow tables are rebalanced
    into a few files per partition. Wide tables are written without a shuffle, which would be larger than the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, time: str, key: str | None = None
    ):
        super().__init__(spark, path)
        self.time = time
        self.key = key

    def part_of(self, time: str, key: str | None) -> str:
        """Return the SQL expression for the partition name of a time and key."""
        bucket_suffix = (
            f" || '_' || pmod(xxhash64({key}), {N_BUCKETS})" if self.key else ""
        )
        return f"nvl(string(date({time})), 'undated'){bucket_suffix}"

    def read_parts(
        self, parts: Collection[str], empty_as: StructType | str | None = None
    ) -> DataFrame:
        """Read only the named partitions."""
        return self._read(set(parts).__contains__, empty_as)

    def read_days(
        self, days: Collection[date], empty_as: StructType | str | None = None
    ) -> DataFrame:
        """Read only the partitions for the given days."""
        partition_dates = set(map(str, days))
        return self._read(
            lambda partition: partition.partition("_")[0] in partition_dates, empty_as
        )

    def stored_near(self, rows: DataFrame) -> DataFrame:
        # Safe to collect: the result is bounded by the number of days times the number of buckets.
        affected_partitions = (
            rows.selectExpr(self.part_of(self.time, self.key)).distinct().collect()
            if self.exists()
            else []
        )
        return self.read_parts(
            [partition for (partition,) in affected_partitions], empty_as=rows.schema
        )

    def _save(self, rows: DataFrame, folder: str) -> dict[str, str]:
        partitioned = rows.withColumn(
            _PARTITION_COLUMN, F.expr(self.part_of(self.time, self.key))
        )
        # Rebalancing writes few files per partition while still letting Spark split a skewed partition across tasks.
        partitioned = (
            partitioned.hint("rebalance", _PARTITION_COLUMN)
            if len(rows.columns) < _WIDE_TABLE_THRESHOLD
            else partitioned
        )
        _writer(partitioned).partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{folder}"
        )
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._names(f"{folder}/{_PARTITION_COLUMN}=*")
        }


class Output:
    """The directory for a job's output tables. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def table(self, name: str, recurring: Sequence[str] = ()) -> Table:
        """Open an unpartitioned table."""
        return Table(self.spark, f"{self.folder}/{name}", recurring)

    def daily(
        self, name: str, time: str, key: str | None = None
    ) -> DatePartitionedTable:
        """Open a table partitioned by the date of the ``time`` column and optionally bucketed by ``key``."""
        return DatePartitionedTable(self.spark, f"{self.folder}/{name}", time, key)

    def publish(
        self, name: str, rows: DataFrame, recurring: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        return self.table(name, recurring).replace(rows)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently."""
        published = run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )
        return dict(zip(tables, published))
