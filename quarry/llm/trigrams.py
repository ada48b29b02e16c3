"""What a regular expression demands of a text, as a Boolean query of trigrams.

A query is a trigram, ``("and", queries)``, ``("or", queries)`` or None, which
every text meets.  Trigrams are in lower case, so one index serves patterns that
heed case and patterns that don't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import TypeVar

Query = str | tuple[str, list] | None
Result = TypeVar("Result")

#: Most strings that a part of a pattern is spelled out to.
MOST_SPELLINGS = 64


def _joined(parts: Iterable[set[str] | None]) -> set[str] | None:
    """All concatenations of one string of each part, None if too many."""
    whole = {""}
    for part in parts:
        if part is None or len(whole) * len(part) > MOST_SPELLINGS:
            return None
        whole = {"".join(pair) for pair in product(whole, part)}
    return whole


def _spellings(kind, value) -> set[str] | None:
    """All strings that one item of a pattern matches, None if too many."""
    if kind is op.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return None if any(v > 127 for _, v in value) else {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(_spellings(*item) for item in value[3])
    if kind is op.BRANCH:
        ways = [_joined(_spellings(*item) for item in branch) for branch in value[1]]
        return None if None in ways else set().union(*ways)
    if kind is op.MAX_REPEAT and value[1] <= 3:
        once = _joined(_spellings(*item) for item in value[2])
        ways = [_joined([once] * times) for times in range(value[0], value[1] + 1)]
        return None if None in ways else set().union(*ways)
    return None


def _both(queries: Iterable[Query]) -> Query:
    known = [query for query in queries if query is not None]
    return ("and", known) if known else None


def _either(queries: Iterable[Query]) -> Query:
    queries = list(queries)
    return None if None in queries else ("or", queries)


def _one_of(strings: set[str]) -> Query:
    """The text holds one of these strings."""
    sets = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
    least = [s for s in sets if not any(other < s for other in sets)]
    return _either(_both(sorted(s)) for s in sorted(least, key=sorted))


def _demands(items) -> Query:
    """What a sequence of items demands: runs of items with few spellings are
    spelled out as a whole, the others are looked into."""
    run, found = {""}, []
    for kind, value in items:
        spelled = _spellings(kind, value)
        longer = _joined([run, spelled])
        if longer is None:
            found.append(_one_of(run))
        run = longer or spelled or {""}
        if spelled is None:
            if kind is op.SUBPATTERN:
                found.append(_demands(value[3]))
            elif kind is op.BRANCH:
                found.append(_either(_demands(branch) for branch in value[1]))
            elif kind is op.MAX_REPEAT and value[0]:
                found.append(_demands(value[2]))
    return _both([*found, _one_of(run)])


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of ``pattern`` brings into a text."""
    return _demands(parser.parse(pattern))


def trigrams_of(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(trigrams_of, query[1]))


def evaluate(
    query: Query, look_up: Callable[[str], Result], both: Callable[[Result, Result], Result], either: Callable[[Result, Result], Result]
) -> Result:
    """Combine what ``look_up`` gives for each trigram as the query says."""
    if isinstance(query, str):
        return look_up(query)
    kind, parts = query
    return reduce(both if kind == "and" else either, (evaluate(part, look_up, both, either) for part in parts))
