"""Marked passages of a text: their type, order and summary columns."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions count code points; the end is exclusive.
SPANS = "array<struct<kind:string,start:int,end:int>>"


def span_rows(found: list[tuple[str, int, int]]) -> list[dict]:
    """Spans of one text as rows of the type ``SPANS``."""
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def overlap_test(taken: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a passage overlaps one of the spans."""
    ordered = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in ordered]
    reached = list(accumulate((end for _, end in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reached[before - 1] > start

    return overlaps


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def of_kinds(spans: Column, kinds) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
