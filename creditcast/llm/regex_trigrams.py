"""Derive, from a regular expression, trigrams that every match must contain.

The result is a Boolean query in conjunctive form: each clause is a set of
trigrams of which a matching text holds at least one. Patterns are read
without regard to case, and the queries are meant for lower-cased text.
"""

from __future__ import annotations

from re import _constants as codes, _parser as parser

#: A part with more spellings than this counts as unknown.
MOST_SPELLINGS = 64

Clauses = list[frozenset[str]]


def _trigrams(spellings: set[str]) -> Clauses:
    """Clauses that hold when a text contains one of the spellings in full."""
    pieces = [[s[i : i + 3] for i in range(len(s) - 2)] for s in spellings]
    if not pieces or not all(pieces):
        return []
    longest = max(map(len, pieces))
    return [frozenset(p[min(i, len(p) - 1)] for p in pieces) for i in range(longest)]


def _spellings(node: tuple) -> set[str] | None:
    """All spellings of a small part, or None when they are open-ended."""
    kind, value = node
    if kind is codes.LITERAL:
        return {chr(value).lower()}
    if kind is codes.IN and all(k is codes.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is codes.SUBPATTERN:
        return _joined(value[-1])
    if kind is codes.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[1] != codes.MAXREPEAT and value[1] <= 4:
        one = _joined(value[2])
        if one is None:
            return None
        found, power = set(), {""}
        for n in range(value[1] + 1):
            if n >= value[0]:
                found |= power
            power = {a + b for a in power for b in one}
            if len(power) > MOST_SPELLINGS:
                return None
        return found
    return {""} if kind is codes.AT else None


def _joined(parts) -> set[str] | None:
    whole = {""}
    for part in parts:
        options = _spellings(part)
        if options is None:
            return None
        whole = {a + b for a in whole for b in options}
        if len(whole) > MOST_SPELLINGS:
            return None
    return whole


def _clauses(parts) -> Clauses:
    """Walk a sequence; stretches with known spellings give the clauses."""
    found, run = [], {""}
    for part in parts:
        options = _spellings(part)
        longer = None if options is None else {a + b for a in run for b in options}
        if longer is not None and len(longer) <= MOST_SPELLINGS:
            run = longer
            continue
        found += _trigrams(run)
        run = options or {""}
        kind, value = part
        if options is None and kind is codes.SUBPATTERN:
            found += _clauses(value[-1])
        elif options is None and kind in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[0] > 0:
            found += _clauses(value[2])
    return found + _trigrams(run)


def mandatory_trigrams(pattern: str) -> Clauses:
    """Clauses of trigrams; an empty list means that every text must be scanned."""
    return list(dict.fromkeys(_clauses(parser.parse(pattern))))
