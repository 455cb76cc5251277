"""Find secrets in documents by rules, scanning only texts that can match.

A trigram index narrows the search: each rule's pattern gives a Boolean query
over trigrams, the postings of those trigrams are intersected, and only the
documents that remain are scanned with the pattern. A pattern without mandatory
trigrams scans every document.

Defined results: a missing or empty text has no findings; repeated rows are
scanned each by itself; positions count code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from creditcast.llm.regex_trigrams import mandatory_trigrams
from creditcast.llm.wording import lower_ascii, whole


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose group ``group`` (0: the match) must have ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


ASSIGNMENT = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    8,
    2,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", 16)
HEX_STRING = SecretRule("hex", r"[0-9a-f]{32,}", 32)
#: Formats that name themselves: PEM blocks, code hosts, chat and payment tokens, signed web tokens.
PRIVATE_KEY = SecretRule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27)
HOST_TOKEN = SecretRule("host", r"gh[pousr]_[A-Za-z0-9]+", 40)
CHAT_TOKEN = SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15)
PAYMENT_KEY = SecretRule("payment", r"sk_live_[A-Za-z0-9]+", 24)
WEB_TOKEN = SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30)

BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_STRING)
ALL_RULES = (*BASE_RULES, PRIVATE_KEY, HOST_TOKEN, CHAT_TOKEN, PAYMENT_KEY, WEB_TOKEN)


def trigram_postings(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of the wanted trigrams over lower-cased texts: trigram, doc_id."""
    held = F.array_compact(
        F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams])
    )
    return (
        documents.select("doc_id", lower_ascii(F.col("text")).alias("lowered"))
        .select("doc_id", F.explode_outer(held).alias("trigram"))
    )


def candidate_documents(documents: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Documents that satisfy a rule's trigram query: doc_id, kinds (array of rule kinds)."""
    clauses = [
        (rule.kind, number, trigram)
        for rule in rules
        for number, clause in enumerate(mandatory_trigrams(rule.pattern))
        for trigram in sorted(clause)
    ]
    needed = [
        (rule.kind, len(query)) for rule in rules if (query := mandatory_trigrams(rule.pattern))
    ]
    spark = documents.sparkSession
    # Both tables hold a few rows for each rule.
    query = F.broadcast(spark.createDataFrame(clauses, "kind string, clause int, trigram string"))
    wanted = F.broadcast(spark.createDataFrame(needed, "kind string, clauses int"))
    return (
        trigram_postings(documents, sorted({t for _, _, t in clauses}))
        .join(query, "trigram")
        .groupBy("doc_id", "kind")
        .agg(F.size(F.collect_set("clause")).alias("clauses"))
        .join(wanted, ["kind", "clauses"])
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule's matches, leftmost and not overlapping, as structs.

    The pattern is matched together with the text before it; the lengths of
    both, added up, give the positions.
    """
    scan = rf"([\s\S]*?)(?:({rule.pattern})|\z)"
    gap, match, secret = (
        F.regexp_extract_all(text, F.lit(scan), F.lit(group)) for group in (1, 2, rule.group + 2)
    )
    found = F.arrays_zip(
        F.transform(gap, F.length).alias("gap"),
        F.transform(match, F.length).alias("match"),
        F.transform(secret, F.length).alias("secret"),
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def step(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + m["gap"]
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
            (start + m["match"]).alias("end"),
        )
        kept = F.when(m["secret"] >= rule.least, F.array_append(so_far["spans"], span))
        return F.struct(
            (start + m["match"]).alias("at"), kept.otherwise(so_far["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(found, start, step, lambda done: done["spans"])


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """All of ``documents`` (doc_id, text and any others) with a column ``secrets``.

    ``secrets`` lists start, order (the rule's place in ``rules``), kind and
    end of each finding, sorted. It replaces a column of that name. A document
    without a doc_id is not in the index, so all rules are tried on it.
    """
    kinds = candidate_documents(documents.select("doc_id", "text"), rules).withColumnRenamed("doc_id", "found_id")
    joined = documents.select(F.struct("*").alias("row")).join(kinds, F.col("row.doc_id") == F.col("found_id"), "left")
    text, spans = whole(F.col("row.text")), []
    for order, rule in enumerate(rules):
        worth = text.rlike(rule.pattern)
        if mandatory_trigrams(rule.pattern):
            listed = F.coalesce(F.array_contains("kinds", rule.kind), F.col("row.doc_id").isNull())
            worth = listed & worth
        spans.append(F.when(worth, rule_spans(text, rule, order)).otherwise(F.array()))
    others = [F.col(f"row.`{c}`") for c in documents.columns if c != "secrets"]
    return joined.select(*others, F.array_sort(F.concat(*spans)).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch covered by spans replaced by ``mask``."""

    def step(so_far: Column, s: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        piece = F.when(s["start"] >= so_far["at"], F.concat(before, F.lit(mask))).otherwise("")
        return F.struct(
            F.greatest(so_far["at"], s["end"]).alias("at"),
            F.concat(so_far["out"], piece).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
