"""Values of a column handled a few at a time inside a Python task.

Parsed documents take many times the memory of their text, so a task parses and
hands over about a megabyte of it at once, however many rows Spark sends together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd

SLICE_SIZE = 1 << 20


def cuts(sizes: Iterable[int], limit: int = SLICE_SIZE) -> Iterator[tuple[int, int]]:
    """Ranges of successive rows that add up to ``limit``, or hold one larger row."""
    start, row, total = 0, -1, 0
    for row, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    if row >= start:
        yield start, row + 1


def slices(*columns: pd.Series) -> Iterator[tuple[pd.Series, ...]]:
    """Successive rows of equally long columns, cut by the size of the first one's values."""
    for start, end in cuts(len(v) if isinstance(v, (str, bytes, bytearray)) else 0 for v in columns[0]):
        yield tuple(column.iloc[start:end] for column in columns)
