"""Helpers for arrays of ``(start, end, kind)`` text spans, in code points with exclusive ends."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    lit,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from slotlake.llm.arrays import let, scan

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(list(kinds)))


def listing(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a marker such as ``[EMAIL]``. Null text stays null.

    The spans must be sorted by start. Overlapping spans are merged under the first one's marker.
    """

    def build_redacted_text(characters: Column, running_max_end: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(running_max_end, index - 1), lit(0))
            marker = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), marker),
            )

        suffix = slice_text(element_at(running_max_end, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    inputs = struct(
        split(text, "").alias("characters"), scan(spans["end"], greatest).alias("reach")
    )
    redacted = let(
        inputs, lambda bound: build_redacted_text(bound["characters"], bound["reach"])
    )
    return when(size(spans) > 0, redacted).otherwise(text)
