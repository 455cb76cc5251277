"""Column expressions that cut text into words, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def whole(text: Column) -> Column:
    """The text, a missing one as empty."""
    return F.coalesce(text, F.lit(""))


def count_words(text: Column) -> Column:
    """Number of runs of non-blank characters."""
    return F.regexp_count(whole(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def words(text: Column) -> Column:
    """Runs of non-blank characters as an array; empty for a missing text."""
    return F.array_remove(F.split(whole(text), BLANK + "+"), "")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word (all of it if there are fewer); blanks stay as they are."""
    word = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++)"
    # Possessive, so that long texts need no deep stack.
    return F.regexp_substr(whole(text), F.concat(F.lit(f"^{word}{{0,"), n.cast("string"), F.lit("}+")))


def lower_ascii(text: Column) -> Column:
    """``A-Z`` in lower case, every other character unchanged."""
    return F.translate(whole(text), UPPER, LOWER)


def alphanumeric_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return F.array_remove(
        F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""
    )
