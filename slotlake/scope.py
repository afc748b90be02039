"""The networks and inclusive ranges that a job reads, overwrites or records as processed.

Ranges are measured in *positions*: Unix seconds of slot time, or execution block numbers.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from slotlake.columns import NETWORK, SLOT_TIME

Bound = datetime | str | int | None


@dataclass(frozen=True)
class Axis:
    """The column used to split a table into ranges."""

    column: str
    is_time: bool

    def position(self) -> Column:
        return unix_seconds(self.column) if self.is_time else col(self.column)

    def value(self, position: float) -> Column:
        """Return a literal of the column's type to allow Parquet predicate pushdown."""
        return timestamp_seconds(lit(position)) if self.is_time else lit(position)


BY_SLOT_TIME = Axis(SLOT_TIME, is_time=True)
BY_BLOCK_NUMBER = Axis("block_number", is_time=False)


def to_position(bound: datetime | str | int) -> float:
    """Convert a timestamp (UTC by default) to Unix seconds. Numeric bounds keep their value."""
    if isinstance(bound, str):
        bound = int(bound) if bound.isdigit() else datetime.fromisoformat(bound)
    if isinstance(bound, datetime):
        return (
            bound if bound.tzinfo else bound.replace(tzinfo=timezone.utc)
        ).timestamp()
    return bound


@dataclass(frozen=True)
class Range:
    """An inclusive range of positions for one network, or for all if ``network`` is ``None``."""

    network: str | None = None
    start: float = -math.inf
    end: float = math.inf

    def shared_with(self, other: "Range") -> "Range | None":
        if None not in (self.network, other.network) and self.network != other.network:
            return None
        start = max(self.start, other.start)
        end = min(self.end, other.end)
        network = other.network if self.network is None else self.network
        return Range(network, start, end) if start <= end else None

    def predicate(self, axis: Axis | None) -> Column:
        condition = lit(True) if self.network is None else col(NETWORK) == self.network
        if axis and self.start > -math.inf:
            condition &= col(axis.column) >= axis.value(self.start)
        if axis and self.end < math.inf:
            condition &= col(axis.column) <= axis.value(self.end)
        return condition


class Scope:
    """A sorted set of ranges. Overlapping ranges of the same network are merged."""

    def __init__(self, ranges: Iterable[Range] = ()):
        merged: list[Range] = []
        for span in sorted(ranges, key=_start_sort_key):
            if (
                merged
                and merged[-1].network == span.network
                and span.start <= merged[-1].end
            ):
                merged[-1] = replace(merged[-1], end=max(merged[-1].end, span.end))
            elif span.start <= span.end:
                merged.append(span)
        self._ranges = tuple(merged)

    @classmethod
    def of(
        cls,
        start: Bound = None,
        end: Bound = None,
        networks: Iterable[str] | None = None,
    ) -> "Scope":
        """Create a scope with one range per network. Omitted arguments are unrestricted."""
        low = -math.inf if start is None else math.ceil(to_position(start))
        high = math.inf if end is None else math.floor(to_position(end))
        if low > high:
            raise ValueError(f"the range from {start} to {end} is empty")
        if networks is None or isinstance(networks, str):
            networks = [networks]
        return cls(Range(network, low, high) for network in networks)

    def __iter__(self) -> Iterator[Range]:
        return iter(self._ranges)

    def __len__(self) -> int:
        return len(self._ranges)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Scope) and self._ranges == other._ranges

    def __hash__(self) -> int:
        return hash(self._ranges)

    def __repr__(self) -> str:
        spans = ", ".join(f"{r.network or '*'} {r.start}..{r.end}" for r in self)
        return f"Scope({spans})"

    def __or__(self, other: "Scope") -> "Scope":
        return Scope([*self, *other])

    def __and__(self, other: "Scope") -> "Scope":
        return Scope(
            left.shared_with(right) for left in self for right in other.meeting(left)
        )

    def __sub__(self, other: "Scope") -> "Scope":
        """Subtract ``other``, keeping boundary positions so that recorded ranges can merge."""
        return self._outside(other, margin=0)

    def without(self, other: "Scope") -> "Scope":
        """Return only the positions that are not in ``other``."""
        return self._outside(other, margin=1)

    def joined_to(self, other: "Scope") -> "Scope":
        """Extend each range to include the boundary of any adjacent range in ``other``."""

        def get_padding(span: Range, position: float) -> int:
            return 1 if other.meeting(Range(span.network, position, position)) else 0

        return Scope(
            replace(
                r,
                start=r.start - get_padding(r, r.start - 1),
                end=r.end + get_padding(r, r.end + 1),
            )
            for r in self
        )

    def meeting(self, span: Range) -> list[Range]:
        """Return the ranges that overlap ``span``, sorted by start position."""
        if span.network is None:
            return sorted(filter(span.shared_with, self), key=lambda r: r.start)
        overlapping = []
        for network_key in (_network_sort_key(span.network), _network_sort_key(None)):
            low = bisect_left(
                self._ranges, (network_key, span.start), key=_end_sort_key
            )
            overlapping += self._ranges[
                low : bisect_right(
                    self._ranges, (network_key, span.end), key=_start_sort_key
                )
            ]
        return sorted(overlapping, key=lambda r: r.start)

    @property
    def is_bounded(self) -> bool:
        return all(math.isfinite(span.end - span.start) for span in self)

    def widened(self, before: float, after: float) -> "Scope":
        return Scope(
            replace(r, start=r.start - before, end=r.end + after) for r in self
        )

    def whole_networks(self) -> "Scope":
        return self.widened(math.inf, math.inf)

    def bridged(self, ranges_per_network: int = 1) -> "Scope":
        """Fill the smallest gaps so that each network has at most ``ranges_per_network`` ranges."""
        gaps_to_fill = []
        for network in {span.network for span in self}:
            network_ranges = [span for span in self if span.network == network]
            gaps = [
                Range(network, left.end, right.start)
                for left, right in pairwise(network_ranges)
            ]
            gaps.sort(key=lambda gap: gap.end - gap.start, reverse=True)
            gaps_to_fill += gaps[ranges_per_network - 1 :]
        return self | Scope(gaps_to_fill)

    def predicate(self, axis: Axis | None) -> Column:
        """Build a filter for rows in the scope. Without an axis, filter by network only."""
        condition = lit(False)
        for span in self if axis else self.whole_networks():
            condition |= span.predicate(axis)
        return condition

    def _outside(self, other: "Scope", margin: int) -> "Scope":
        remaining = []
        for span in self:
            covered_until = None
            for covered in other.meeting(span):
                if covered.network not in (None, span.network):
                    continue
                if covered.start > (
                    span.start if covered_until is None else covered_until
                ):
                    start = (
                        span.start if covered_until is None else covered_until + margin
                    )
                    remaining.append(Range(span.network, start, covered.start - margin))
                covered_until = (
                    covered.end
                    if covered_until is None
                    else max(covered_until, covered.end)
                )
            if covered_until is None or covered_until < span.end:
                remaining.append(
                    span
                    if covered_until is None
                    else replace(span, start=covered_until + margin)
                )
        return Scope(remaining)


def _network_sort_key(network: str | None) -> tuple[bool, str]:
    return network is None, network or ""


def _start_sort_key(span: Range) -> tuple:
    return _network_sort_key(span.network), span.start


def _end_sort_key(span: Range) -> tuple:
    return _network_sort_key(span.network), span.end


FULL_SCOPE = Scope([Range()])
EMPTY_SCOPE = Scope()
