"""Quality rules: a decision list learned from labelled documents.

Sequential covering learns rules that recognise poor documents by statistics
of their text. A rule grows by the threshold condition with the highest
information gain on two thirds of the labelled documents, is pruned back on
the rest, and what it covers is taken out before the next rule is learned.
Learning reads histograms that Spark counts over all labelled rows; only these
reach the driver. The finished list is one ordered ``CASE WHEN`` expression.

Defined results: a missing text has no words; a document without a label, or
with a missing one, teaches nothing; without labels of both kinds the list is
empty and passes every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from creditcast.llm.storage import stored
from creditcast.llm.text_statistics import text_statistics

#: What conditions compare: ratios of the counts of a text.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def feature(name: str) -> Column:
    above, below = FEATURES[name]
    return F.col(above) / F.greatest(F.col(below), F.lit(1))


def covers(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def information_gain(poor: int, good: int, poor_before: int, good_before: int) -> float:
    """Gain of narrowing a rule from the counts before to those now."""
    if not poor:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(poor_before / (poor_before + good_before)))


def thresholds(labelled: DataFrame, cuts: int) -> dict[str, list[float]]:
    """Quantiles of each feature among poor and among good documents."""
    shares = [i / cuts for i in range(cuts + 1)]
    found = labelled.groupBy("poor").agg(
        *[F.percentile_approx(feature(name), shares, 10_000).alias(name) for name in FEATURES]
    )
    rows = found.collect()
    return {name: sorted({v for r in rows for v in r[name]}) for name in FEATURES}


def _bin(name: str, cuts: list[float]) -> Column:
    """How many of the sorted cuts lie below the feature's value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < feature(name)))


def best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition with the highest gain on ``rows``, and the good rows that it leaves."""
    bins = F.array(*[F.struct(F.lit(name).alias("feature"), _bin(name, cuts[name]).alias("bin")) for name in FEATURES])
    counted = (
        rows.select("poor", F.explode(bins).alias("b"))
        .groupBy("b.feature", "b.bin")
        .agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good"))
        .collect()
    )
    best, most, left = None, 0.0, 0
    for name in FEATURES:
        bars = {r["bin"]: (r["poor"], r["good"]) for r in counted if r["feature"] == name}
        poor_all, good_all = (sum(b[i] for b in bars.values()) for i in (0, 1))
        poor = good = 0
        for i, threshold in enumerate(cuts[name]):
            here = bars.get(i, (0, 0))
            poor, good = poor + here[0], good + here[1]
            for above, p, n in ((False, poor, good), (True, poor_all - poor, good_all - good)):
                gain = information_gain(p, n, poor_all, good_all) if poor_all else 0.0
                if gain > most + 1e-9:
                    best, most, left = Condition(name, above, threshold), gain, n
    return best, left


def pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The prefix of ``rule`` that is most often right on held-back rows, and how often."""
    prefixes = [rule[: i + 1] for i in range(len(rule))]
    sums = [
        F.sum(F.when(covers(p), value).otherwise(0)).alias(f"{name}{i}")
        for i, p in enumerate(prefixes)
        for name, value in (("poor", F.col("poor")), ("all", F.lit(1)))
    ]
    row = rows.agg(*sums).first()
    right = [((row[f"poor{i}"] or 0) + 1) / ((row[f"all{i}"] or 0) + 2) for i in range(len(prefixes))]
    best = max(range(len(prefixes)), key=lambda i: (right[i], -i))
    return prefixes[best], right[best]


def learn_rules(
    labelled: DataFrame,
    cuts: int = 20,
    most_rules: int = 12,
    most_conditions: int = 4,
    least_right: float = 0.9,
) -> list[Rule]:
    """Learn rules for poor documents from text statistics with ``poor`` (0 or 1).

    A rule must be right on ``least_right`` of the held-back rows that it covers.
    """
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    counts = {r["poor"]: r["count"] for r in labelled.groupBy("poor").count().collect()}
    if len(counts) < 2:
        return []
    limits, rules = thresholds(labelled, cuts), []
    rest = labelled
    while len(rules) < most_rules:
        growing, rule = rest.filter(~held_back), ()
        while len(rule) < most_conditions:
            condition, good_left = best_condition(growing, limits)
            if condition is None:
                break
            rule = (*rule, condition)
            growing = growing.filter(condition.column())
            if not good_left:
                break
        if not rule:
            break
        rule, right = pruned(rule, rest.filter(held_back))
        if right < least_right:
            break
        rules.append(rule)
        rest = rest.filter(~covers(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects, as one ordered conditional expression."""
    decision = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        decision = decision.when(covers(rule), F.lit(False))
    return decision.otherwise(F.lit(True))


def with_base_verdict(statistics: DataFrame) -> DataFrame:
    """Add ``base_failed``: under 50 words, or more than half of the words in repeated 3-word windows."""
    repeated = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return statistics.withColumn("base_failed", (F.col("n_words") < 50) | repeated)


def rules_from_labels(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from the labelled rows of ``statistics`` that do not fail outright."""
    labelled = stored(
        statistics.filter(~F.col("base_failed"))
        .join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
        .withColumn("poor", F.when(F.col("quality") == 0, 1).otherwise(0))
        .drop("quality"),
        "labelled_statistics",
    )
    return learn_rules(labelled)


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge ``documents`` (doc_id, text) by rules learned from ``labels`` (doc_id, quality).

    Texts of under 50 words, or with more than half of their words in repeated
    3-word windows, fail outright (``base_failed``); the learned list decides
    on the others. Returns the text statistics, base_failed and kept.
    """
    statistics = with_base_verdict(stored(text_statistics(documents), "text_statistics"))
    rules = rules_from_labels(statistics, labels)
    return statistics.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass ``judge_quality``, with all their columns.

    Each row is judged by its own text, also if it shares its doc_id or has
    none. Rules are learned from the labelled documents first, so that all
    others are read once and no text is shuffled. Verdicts are stored beside
    the rows, as a filter on them would be computed together with the counts.
    """
    labelled = documents.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    rules = rules_from_labels(with_base_verdict(stored(text_statistics(labelled), "text_statistics")), labels)
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    judged = with_base_verdict(text_statistics(rows, "row"))
    verdicts = judged.select("row", (~F.col("base_failed") & verdict(rules)).alias("kept"))
    return stored(verdicts, "quality_verdicts").filter("kept").select("row.*")
