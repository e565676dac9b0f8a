"""DataFrame helpers for the text operators: document keys, column passthrough and skew-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import quoted
from millwatch.operators.joins import MAX_BROADCAST_ROWS

# Composite key that distinguishes documents even when IDs are null or duplicated. Sorts by ID, nulls last.
DOC_KEY = "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', xxhash64(text))"

# Java's \S is exactly [^\x20\x09-\x0D].
WORDS = r"regexp_extract_all(nvl(text, ''), '\\S+', 0)"


def let(body: str, /, **bindings: str) -> str:
    """Build a SQL let-expression in which each binding is visible to later bindings and to ``body``.

    Spark re-evaluates expressions inside a lambda for every element; a bound value is computed once per row.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def unpack_struct(row: str, columns: Sequence[str], **outputs: str) -> list[Column]:
    """Select ``columns`` from the struct ``row`` along with ``outputs``, which override fields of the same name."""
    passthrough_columns = [
        name.lower() if name.lower() in outputs else name for name in columns
    ]
    expressions = {
        name: f"{row}.{quoted(name)}" for name in passthrough_columns
    } | outputs
    return [F.expr(sql).alias(name) for name, sql in expressions.items()]


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    n_facts: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, handling skewed join keys.

    The lookup table is broadcast if its row count ``n_facts`` is provided and small enough. Otherwise the join
    key is salted with the hash of ``spread_by``. Each lookup row is replicated only for the salts its key uses,
    so rare keys add no overhead. The salted join scans ``rows`` twice.
    """
    if n_facts is not None and n_facts <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, how)
    n_salts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), {n_salts})")
    )
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def filter_by_doc_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_key`` in ``keys_df``."""
    keyed_df = docs.selectExpr(f"{DOC_KEY} AS doc_key", "struct(*) AS row")
    return (
        keyed_df.join(keys_df, "doc_key", "left_semi")
        .dropDuplicates(["doc_key"])
        .select("row.*")
    )
