"""Segment concatenated hostnames, such as ``freecasinochips``, into their most likely words.

The vocabulary is a table of arbitrary size. Each host is joined with only the words it contains, then segmented
with the Viterbi algorithm under a unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import double, named_columns
from millwatch.llm.frames import skew_safe_join
from millwatch.session import checkpoint

MAX_WORD_LETTERS = 24

# Extract the runs of letters in a host. A valid DNS label has at most 63 characters.
_HOST_LETTER_RUNS = r"regexp_extract_all(host, '\\p{L}{1,63}', 0)"
_COST_PER_UNKNOWN_LETTER = math.log(10)


def viterbi_split(
    text: str, costs: Mapping[str, float], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost word segmentation of ``text``. Ties are broken in favor of the longest final word.

    An out-of-vocabulary word costs ``unknown_cost`` plus a penalty that makes it ten times less likely per letter.
    """

    def word_cost(word: str) -> float:
        return costs.get(word, unknown_cost + _COST_PER_UNKNOWN_LETTER * len(word))

    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(text[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(text)
    while end:
        _, start = best[end]
        words.append(text[start:end])
        end = start
    return words[::-1]


def segment_hosts(hosts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct ``host`` into ``host_words``, using a materialized ``word`` and ``count`` vocabulary."""
    (total_count,) = vocabulary.selectExpr("nvl(sum(count), 1)").first()
    unknown_cost = math.log(total_count)
    distinct_hosts = hosts.select("host").distinct()
    host_runs = checkpoint(
        distinct_hosts.select(
            "host",
            *named_columns(
                number="monotonically_increasing_id()", names=_HOST_LETTER_RUNS
            ),
        )
    )
    explode_steps = dict(
        name="array_distinct(names)",
        tail=f"transform(sequence(1, length(name)), at -> substr(name, at, {MAX_WORD_LETTERS}))",
        word="transform(sequence(1, length(tail)), n -> left(tail, n))",
    )
    substrings = host_runs
    for column, array_sql in explode_steps.items():
        substrings = substrings.selectExpr(
            "number", f"explode({array_sql}) AS {column}"
        )
    costs = vocabulary.selectExpr("word", f"{double(unknown_cost)} - ln(count) AS cost")
    matches = skew_safe_join(substrings, costs, "word", spread_by="number", how="inner")
    matches = matches.groupBy("number").agg(
        *named_columns(known="collect_set(struct(word, cost))")
    )

    @F.arrow_udf("array<string>")
    def segment(batch_runs: pa.Array, batch_matches: pa.Array) -> pa.Array:
        words = []
        for row_runs, row_matches in zip(batch_runs, batch_matches):
            word_costs = {
                entry["word"]: entry["cost"] for entry in row_matches.as_py() or ()
            }
            words.append(
                [
                    word
                    for run in row_runs.as_py()
                    for word in viterbi_split(run, word_costs, unknown_cost)
                ]
            )
        return pa.array(words, pa.list_(pa.string()))

    return host_runs.join(matches, "number", "left").select(
        "host", segment("names", "known").alias("host_words")
    )
