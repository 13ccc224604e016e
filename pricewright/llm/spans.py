"""Column expressions over arrays of spans: structs with a ``start`` and an exclusive ``end``.

Spans may overlap and need not be sorted. Sorting the starts and ends independently preserves
their union, so gaps can be found by comparing each start with the previous end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def covered_length(starts: Column, ends: Column) -> Column:
    """Return the number of positions covered by at least one span."""
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.sort_array(starts),
        lambda prev_end, next_start: F.greatest(next_start - prev_end, F.lit(0)),
    )
    uncovered = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda acc, gap: acc + gap)
    return F.coalesce(F.array_max(ends), F.lit(0)) - uncovered


def replace_spans(text: Column, starts: Column, ends: Column, marker: str) -> Column:
    """Replace each contiguous range of code points covered by spans with a single ``marker``."""
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.array_append(F.sort_array(starts), F.length(text)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    # Keep the first and last gaps even if empty, so spans at either end of the text get a marker.
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == F.size(starts))
    )

    def join_gaps(chars: Column) -> Column:
        segments = F.transform(
            retained_gaps,
            lambda gap: F.array_join(F.slice(chars, gap.start + 1, gap.length), ""),
        )
        return F.array_join(segments, marker)

    # Split once and slice the array, since each substring call would rescan from the start.
    replaced = F.transform(F.array(F.split(text, "")), join_gaps)[0]
    return F.when(F.size(starts) > 0, replaced).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
