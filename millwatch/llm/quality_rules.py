"""Filter documents by quality using weak supervision, in pure Spark SQL.

Each rule is a labeling function that votes good, votes bad, or abstains. Expectation-maximization (Dawid and Skene
1979) estimates each rule's accuracy on good and bad texts from the agreement between rules, without labels. Texts
are kept based on their posterior probability of being good, so one unreliable rule cannot reject a text by itself.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwatch.functions.scalars import double, named_columns, quoted
from millwatch.llm.frames import WORDS, let, unpack_struct
from millwatch.session import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one count per vote pattern to the driver, and there are up to 3 ** MAX_RULES patterns.
MAX_RULES = 12

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_POSITION_BITS = 31


class QualityRule(NamedTuple):
    """A labeling function that votes 1 when ``fault`` is below ``good`` and -1 when it is above ``bad``.

    ``fault`` is a SQL expression over ``TEXT_METRICS``. The rule abstains when it is null or between the thresholds.
    """

    name: str
    fault: str
    good: float
    bad: float

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.fault} < {self.good} THEN 1 WHEN {self.fault} > {self.bad} THEN -1 ELSE 0 END"


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    QualityRule("punctuation", "try_divide(n_marks, word_chars)", 0.08, 0.12),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", 0.05, 0.2),
    QualityRule("letterless_words", "try_divide(n_letterless, n_words)", 0.1, 0.2),
    QualityRule("shouting", "try_divide(n_capital_runs, n_words)", 0.1, 0.3),
    QualityRule("word_length", "abs(try_divide(word_chars, n_words) - 6.5)", 3.0, 3.5),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.25, 0.4),
    QualityRule(
        "repeated_lines", "IF(n_lines > 2, n_dup_lines / n_lines, NULL)", 0.15, 0.3
    ),
    QualityRule(
        "small_vocabulary", "1 - try_divide(n_distinct_words, n_words)", 0.7, 0.8
    ),
)


def _repeated_word_count_sql() -> str:
    """Return a SQL expression that counts the ``words`` covered by a trigram that occurs more than once.

    Sorting trigram hashes, with the position packed into the low bits, eliminates most candidates. The rest are
    compared as strings.
    """
    position_mask = (1 << _POSITION_BITS) - 1
    trigram = "words[at], words[at + 1], words[at + 2]"
    neighbor_hash_matches = [
        f"shiftright(key ^ get(keys, j {sign} 1), {_POSITION_BITS}) = 0"
        for sign in "-+"
    ]
    neighbor_text_matches = [
        f"found.phrase = get(windows, j {sign} 1).phrase" for sign in "-+"
    ]
    count_sql = let(
        "aggregate(transform(repeats, (at, j) -> least(3, at - get(repeats, j - 1))), 0L, (total, n) -> total + n)",
        keys=f"sort_array(transform(sequence(0, size(words) - 3), at -> xxhash64({trigram}) & {~position_mask}L | at))",
        suspects=f"transform(filter(keys, (key, j) -> {' OR '.join(neighbor_hash_matches)}), key -> int(key & {position_mask}))",
        windows=f"sort_array(transform(suspects, at -> named_struct('phrase', concat_ws(' ', {trigram}), 'at', at)))",
        repeats=f"sort_array(filter(windows, (found, j) -> {' OR '.join(neighbor_text_matches)}).at)",
    )
    return f"IF(size(words) > 3, {count_sql}, 0)"


TEXT_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(marks, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count_sql(),
    "n_lines": "size(lines)",
    "n_distinct_words": "size(array_distinct(words))",
    "n_marks": "length(marks)",
    "n_mark_runs": "size(filter(runs, run -> length(run) > 1))",
    "n_letterless": r"regexp_count(' ' || body, '\\s[\\p{Punct}\\d]++(?!\\S)')",
    "n_capital_runs": r"regexp_count(body, '\\p{Lu}\\p{Lu}++')",
}


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return a vote's log-likelihood ratio. A rule no better than chance is ignored rather than inverted."""
        if vote == 0 or self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if vote > 0
            else (1 - self.on_good) / self.on_bad
        )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and the accuracy of each rule, in rule order."""

    prior: float
    accuracies: tuple[RuleAccuracy, ...]

    @classmethod
    def fit(cls, counts: Mapping[tuple[int, ...], int], n_rules: int) -> LabelModel:
        """Fit with EM from the text count per vote pattern. Initially, each negative vote divides the odds by 4."""
        posteriors = {
            votes: (
                _sigmoid(math.log(4) * (1.5 - votes.count(-1))) if -1 in votes else 1.0
            )
            for votes in counts
        }
        for _ in range(_MAX_ITERATIONS):
            model = cls._likeliest(counts, posteriors, n_rules)
            previous, posteriors = posteriors, {
                votes: model.posterior(votes) for votes in counts
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < _TOLERANCE
                for votes in counts
            ):
                break
        return model

    @classmethod
    def _likeliest(
        cls,
        counts: Mapping[tuple[int, ...], int],
        posteriors: Mapping[tuple[int, ...], float],
        n_rules: int,
    ) -> LabelModel:
        good_counts = {votes: n * posteriors[votes] for votes, n in counts.items()}
        bad_counts = {votes: n - good_counts[votes] for votes, n in counts.items()}

        def estimate_accuracy(
            class_counts: Mapping[tuple[int, ...], float],
            rule_idx: int,
            correct_vote: int,
        ) -> float:
            vote_counts = [
                (votes[rule_idx], n)
                for votes, n in class_counts.items()
                if votes[rule_idx]
            ]
            return _laplace_smooth(
                sum(n for vote, n in vote_counts if vote == correct_vote),
                sum(n for _, n in vote_counts),
            )

        accuracies = (
            RuleAccuracy(
                estimate_accuracy(good_counts, i, 1),
                estimate_accuracy(bad_counts, i, -1),
            )
            for i in range(n_rules)
        )
        return cls(
            _laplace_smooth(sum(good_counts.values()), sum(counts.values())),
            tuple(accuracies),
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a text with these votes is good."""
        return _sigmoid(
            self._prior_log_odds
            + sum(map(RuleAccuracy.evidence, self.accuracies, votes))
        )

    def posterior_sql(self, votes_sql: str) -> str:
        """Return a SQL expression that computes :meth:`posterior` from an array of votes."""
        terms = [
            f"array({', '.join(double(accuracy.evidence(vote)) for vote in (-1, 0, 1))})[{votes_sql}[{rule_idx}] + 1]"
            for rule_idx, accuracy in enumerate(self.accuracies)
        ]
        return f"1 / (1 + exp(-({' + '.join([double(self._prior_log_odds), *terms])})))"

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.prior / (1 - self.prior))


class RuleLabelingResult(NamedTuple):
    """The labeled ``documents`` and the label ``model`` fitted on them."""

    documents: DataFrame
    model: LabelModel


def apply_quality_rules(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> RuleLabelingResult:
    """Compute metrics for every full ``text``, fit the rule accuracies on all rows, and flag the rows to keep.

    The output has the ``carry`` passthrough columns, the ``TEXT_METRICS``, and:

    - ``base_failed``: the text has fewer than 50 words, or more than half of them are in repeated phrases.
    - ``kept``: the text passes the base check and its ``quality`` is at least ``threshold``.
    - ``quality``: the posterior probability that the text is good.
    - ``votes``: each rule's vote of 1, -1 or 0.

    Output columns overwrite passthrough columns of the same names, and all other input columns are dropped.

    A null text is treated as empty: all rules abstain and it fails the base check. Duplicate rows each count towards
    the fit and get the same result. Empty input returns an empty result and a model that ignores every rule.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    metrics_sql = let(
        f"named_struct({', '.join(f'{name!r}, bigint({sql})' for name, sql in TEXT_METRICS.items())})",
        body="nvl(text, '')",
        words=WORDS,
        lines=r"filter(split(body, '\n'), line -> line RLIKE '\\S')",
        runs=r"regexp_extract_all(body, '\\p{Punct}+', 0)",
        marks="array_join(runs, '')",
    )
    texts = docs.selectExpr(f"struct({', '.join(map(quoted, carry))}) AS row", "text")
    with_metrics = checkpoint(texts.selectExpr("row", f"inline(array({metrics_sql}))"))
    with_votes = with_metrics.selectExpr(
        "*", f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    )
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    model = LabelModel.fit({tuple(votes): n for votes, n in pattern_counts}, len(rules))

    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored = with_votes.select(
        "*",
        *named_columns(
            base_failed=base_failed_sql, quality=model.posterior_sql("votes")
        ),
    )
    scored = scored.selectExpr(
        "*", f"NOT base_failed AND quality >= {double(threshold)} AS kept"
    )
    output_columns = {
        name: name
        for name in (*TEXT_METRICS, "base_failed", "kept", "quality", "votes")
    }
    return RuleLabelingResult(
        scored.select(*unpack_struct("row", carry, **output_columns)), model
    )


def _laplace_smooth(count: float, total: float) -> float:
    return (count + 1) / (total + 2)


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))
