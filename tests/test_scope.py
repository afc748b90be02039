from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotlake.plans.backfill import cut
from slotlake.scope import FULL_SCOPE, EMPTY_SCOPE, Range, Scope

ranges = st.builds(
    lambda network, start, size: Range(network, start, start + size),
    st.sampled_from("ab"),
    st.integers(0, 40),
    st.integers(0, 10),
)
scopes = st.lists(ranges, max_size=6).map(Scope)
deterministic_settings = settings(database=None, deadline=None, derandomize=True)


def expand_positions(scope: Scope) -> set:
    return {
        (r.network, position) for r in scope for position in range(r.start, r.end + 1)
    }


@deterministic_settings
@given(scopes, scopes)
def test_union_intersection_and_difference_match_set_semantics(left, right):
    assert expand_positions(left | right) == expand_positions(left) | expand_positions(
        right
    )
    assert expand_positions(left & right) == expand_positions(left) & expand_positions(
        right
    )
    assert left & FULL_SCOPE == left
    assert expand_positions(left.without(right)) == expand_positions(
        left
    ) - expand_positions(right)


@deterministic_settings
@given(scopes, scopes)
def test_processed_and_remaining_scopes_cover_request_without_gaps(
    requested, processed
):
    remaining = requested - processed
    assert (
        expand_positions(requested) - expand_positions(processed)
        <= expand_positions(remaining)
        <= expand_positions(requested)
    )
    assert requested - (processed | remaining) == EMPTY_SCOPE
    assert processed | remaining == processed | requested


@deterministic_settings
@given(scopes, st.integers(1, 3))
def test_merging_ranges_to_limit_preserves_coverage(scope, max_ranges):
    merged = scope.bridged(max_ranges)
    assert expand_positions(scope) <= expand_positions(merged)
    assert all(
        sum(r.network == network for r in merged) <= max_ranges for network in "ab"
    )


def test_split_ranges_share_boundaries_and_are_ordered_newest_first():
    chunks = cut(Scope.of(5, 25, ["a"]), [10, 20, 30])
    assert chunks == [
        Scope.of(*bounds, ["a"]) for bounds in [(20, 25), (10, 20), (5, 10)]
    ]


def test_time_bounds_default_to_utc():
    utc_plus_one = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    for bound in ("2025-01-01", "1735689600", datetime(2025, 1, 1), utc_plus_one):
        assert Scope.of(bound) == Scope.of(1735689600)


def test_rejects_reversed_range():
    with pytest.raises(ValueError, match="empty"):
        Scope.of(2, 1)
