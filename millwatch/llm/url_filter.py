"""URL filtering: explicit allow and block rules first, then a naive Bayes classifier over the URL's tokens.

The classifier is weakly supervised by the crawl itself, so it needs no hand-labelled URLs. Hosts that contain a
blocked word as a whole word are positive (blocked) examples, and hosts that don't contain one even as a substring
are negative examples. The remaining hosts, such as ``bestcasinochips`` and ``spillsreport``, are distinguished by
their word segmentation.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwatch.functions.scalars import (
    double,
    named_columns,
    quoted,
    round_stat,
    text,
    string_array_literal,
)
from millwatch.llm.frames import skew_safe_join, unpack_struct
from millwatch.llm.segmentation import MAX_WORD_LETTERS, segment_hosts
from millwatch.session import checkpoint

ALLOW = "allow"
BLOCK = "block"

# Keywords that indicate gambling, adult, drug and spam hosts.
BLOCKED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "spam", "warez"),
)

_URL_PATTERN = "'://([^/?#]*)([^?#]*)'"
_HOST = f"translate(regexp_extract(nvl(url, ''), {_URL_PATTERN}, 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PATH = f"regexp_extract(nvl(url, ''), {_URL_PATTERN}, 2)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def fits(self) -> str:
        host_matches = (
            f"host = {text(self.host)} OR endswith(host, {text('.' + self.host)})"
        )
        return f"({host_matches}) AND startswith(path, {text(self.path)})"


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes: the log-odds of being blocked are ``bias`` plus the ``weight`` of every ``token``."""

    bias: float
    weights: DataFrame
    n_tokens: int

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> NaiveBayes:
        """Fit the model on the ``tokens`` of rows with a non-null ``is_blocked``. The input should be materialized.

        The smoothing pseudo-count is split between the classes in proportion to their sizes. Equal pseudo-counts
        would bias every rare token towards the minority class.
        """
        labelled = examples.filter("is_blocked IS NOT NULL")
        class_counts = named_columns(
            bad="count_if(is_blocked)", good="count_if(NOT is_blocked)"
        )
        n_blocked, n_allowed = labelled.agg(*class_counts).first()
        tokens = labelled.selectExpr("is_blocked", "explode(tokens) AS token")
        counts = checkpoint(tokens.groupBy("token").agg(*class_counts))
        n_tokens, n_pos, n_neg = counts.selectExpr(
            "count(*)", "nvl(sum(bad), 0) + 1", "nvl(sum(good), 0) + 1"
        ).first()
        smoothed_pos, smoothed_neg = (
            f"({column} * {double((n_pos + n_neg) / total)} + {double(smoothing)})"
            for column, total in dict(bad=n_pos, good=n_neg).items()
        )
        weights = counts.selectExpr(
            "token", f"ln({smoothed_pos} / {smoothed_neg}) AS weight"
        )
        return cls(math.log((n_blocked + 1) / (n_allowed + 1)), weights, n_tokens)

    def score(self, df: DataFrame) -> DataFrame:
        """Score the ``tokens`` of a materialized DataFrame, returning a probability ``block_score`` per ``number``."""
        tokens = df.selectExpr("number", "explode_outer(tokens) AS token")
        weighted = skew_safe_join(
            tokens, self.weights, "token", spread_by="number", n_facts=self.n_tokens
        )
        probability = f"1 / (1 + exp(-({double(self.bias)} + nvl(sum(weight), 0))))"
        return weighted.groupBy("number").agg(
            *named_columns(block_score=round_stat(probability))
        )


def build_page_vocabulary(pages: DataFrame) -> DataFrame:
    """Count each lowercased ``word`` in the pages' tag-stripped ``html`` and in hyphenated host labels.

    A page's mentions of its own host are excluded; otherwise every concatenated host name would count as a word.
    """
    hyphenated = (
        r"array_join(filter(split(host, '\\.'), label -> contains(label, '-')), ' ')"
    )
    page_text = "regexp_replace(replace(nvl(html, ''), host, ' '), '<[^<>]*+>', ' ')"
    combined_text = f"concat_ws(' ', {hyphenated}, {page_text})"
    words = pages.selectExpr(f"{_HOST} AS host", "html").selectExpr(
        f"explode({_words(combined_text)}) AS word"
    )
    return (
        words.filter(f"length(word) <= {MAX_WORD_LETTERS}")
        .groupBy(*named_columns(word="lower(word)"))
        .count()
    )


def filter_urls(
    pages: DataFrame,
    vocabulary: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    carry: Sequence[str] = ("page_id",),
    label: str = "NULL",
) -> DataFrame:
    """Classify each row's ``url``, segmenting its host using a vocabulary with ``word`` and ``count`` columns.

    The output has the pass-through columns in ``carry``, ``host``, ``path``, the longest matching ``rule`` (if any)
    and ``verdict``. The matching rule sets the verdict; without one, a URL is blocked if ``block_score`` exceeds 0.5.
    ``host_words`` holds the segmented host. ``label`` is a boolean SQL expression for whether a row is known to need
    blocking; where it is non-null, it overrides the training label derived from ``blocked_words``. Output columns
    overwrite pass-through columns of the same name, and input columns not in ``carry`` are dropped.

    Block rules win ties between rules of equal length. A null URL, or one without ``://``, has an empty host and
    path and, like any URL with no known tokens, scores the prior probability of being blocked. Duplicate rows each
    count in training and get the same verdict. Empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    row = f"struct({', '.join(map(quoted, carry))})"
    columns = named_columns(
        row=row,
        number="monotonically_increasing_id()",
        host=_HOST,
        path=_PATH,
        label=f"boolean({label})",
    )
    urls = checkpoint(pages.select(*columns))

    blocklist = string_array_literal(blocked_words)
    seed_words = pages.sparkSession.sql(
        f"SELECT explode({blocklist}) AS word, 1L AS count"
    )
    words = (
        vocabulary.select("word", "count")
        .union(seed_words)
        .groupBy("word")
        .agg(*named_columns(count="sum(count)"))
    )
    segmented = skew_safe_join(
        urls, segment_hosts(urls, checkpoint(words)), "host", spread_by="number"
    )

    has_word_match = f"arrays_overlap({_words('host')}, {blocklist})"
    no_substring_match = f"NOT exists({blocklist}, word -> contains(host, word))"
    training_columns = named_columns(
        tokens=f"host_words || transform({_words('lower(path)')}, word -> '/' || word)",
        is_blocked=f"nvl(label, CASE WHEN {has_word_match} THEN true WHEN {no_substring_match} THEN false END)",
    )
    examples = checkpoint(segmented.select("*", *training_columns))
    scored = examples.join(NaiveBayes.fit(examples).score(examples), "number")

    outputs = dict(
        host="host",
        path="path",
        rule="ruling.name",
        verdict=f"nvl(ruling.verdict, IF(block_score > 0.5, '{BLOCK}', '{ALLOW}'))",
        block_score="block_score",
        host_words="host_words",
    )
    return scored.selectExpr("*", f"{_longest_matching_rule(rules)} AS ruling").select(
        *unpack_struct("row", carry, **outputs)
    )


def _words(expr: str) -> str:
    return rf"regexp_extract_all({expr}, '\\p{{L}}++', 0)"


def _longest_matching_rule(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the ``name`` and ``verdict`` of the longest rule that matches ``host`` and ``path``."""
    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    cases = [
        f"WHEN {rule.fits} THEN named_struct('name', {text(rule.host + rule.path)}, 'verdict', '{rule.verdict}')"
        for rule in by_precedence
    ]
    null_rule = "CAST(NULL AS struct<name: string, verdict: string>)"
    return f"CASE {' '.join(cases)} ELSE {null_rule} END" if cases else null_rule
