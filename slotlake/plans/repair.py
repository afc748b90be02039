"""Repair stored tables with late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from slotlake.columns import SENTRY, SLOT_KEY, SLOT_TIME, UPDATED
from slotlake.functions.clock import seconds_before
from slotlake.models.access import ACCOUNT_ACCESS_RANGE, account_lifetimes
from slotlake.models.propagation import (
    BLOCK_ORDER,
    FIRST_SIGHTING_FIELDS,
    get_first_sightings,
)
from slotlake.operators.joins import salted_join
from slotlake.scope import BY_SLOT_TIME, Bound, to_position
from slotlake.session import materialize
from slotlake.sources import feeds
from slotlake.sources.extents import compute_covering_scope
from slotlake.sources.reader import Sources
from slotlake.storage.tables import DAILY, SlotTable, Table
from slotlake.storage.warehouse import Warehouse

GRACE_SECONDS = 60
UNCHANGED = "unchanged"

_BUILT = "_BUILT"

BLOCK_FIRST_SEEN = SlotTable(
    "block_first_seen", FIRST_SIGHTING_FIELDS | {SENTRY: "string"}, (SENTRY,), DAILY
)


def repair_first_seen(
    sources: Sources, warehouse: Warehouse, late_sightings: DataFrame
) -> DataFrame:
    """Recompute only the slots affected by ``late_sightings``.

    Whole slots are overwritten, so no stale row remains when a sentry's first root changes. Returns
    the table with a ``change`` column: ``added``, ``corrected`` or ``unchanged``.
    """
    scope = compute_covering_scope(late_sightings, BY_SLOT_TIME.position())
    affected_slots = late_sightings.select(*SLOT_KEY).distinct()
    first_sightings = get_first_sightings(
        sources.read(feeds.BLOCK_SIGHTINGS, scope), [SENTRY], BLOCK_ORDER
    )
    repaired = salted_join(
        first_sightings, affected_slots, SLOT_KEY, [SENTRY], "left_semi"
    )

    joined = _with_stored_row(
        repaired, warehouse.read(BLOCK_FIRST_SEEN, scope), BLOCK_FIRST_SEEN
    )
    has_changed = struct(*BLOCK_ORDER) != struct(
        *(f"stored.{name}" for name in BLOCK_ORDER)
    )
    change_type = _classify_change(
        new="added", altered="corrected", if_altered=has_changed
    )
    # Materialize first: the write deletes the files that the comparison reads.
    changes = materialize(joined.select(*BLOCK_FIRST_SEEN.columns, change_type))
    warehouse.store(BLOCK_FIRST_SEEN).replace_slots(changes)
    return _read_with_changes(warehouse, BLOCK_FIRST_SEEN, changes)


def merge_account_accesses(warehouse: Warehouse, accesses: DataFrame) -> DataFrame:
    """Upsert each account's first and last block number from ``accesses``.

    Only new or changed rows are appended, so the merge is idempotent and safe to interrupt.
    Returns the table with a ``change`` column: ``inserted``, ``updated`` or ``unchanged``.
    """
    stored = warehouse.read(ACCOUNT_ACCESS_RANGE)
    joined = _with_stored_row(account_lifetimes(accesses), stored, ACCOUNT_ACCESS_RANGE)
    starts_earlier = col("first_block_number") < col("stored.first_block_number")
    ends_later = col("last_block_number") > col("stored.last_block_number")
    change_type = _classify_change(
        new="inserted", altered="updated", if_altered=starts_earlier | ends_later
    )
    upserts = joined.select(*ACCOUNT_ACCESS_RANGE.columns, change_type).filter(
        col("change") != UNCHANGED
    )
    changes = materialize(upserts)
    warehouse.store(ACCOUNT_ACCESS_RANGE).write(changes)
    return _read_with_changes(warehouse, ACCOUNT_ACCESS_RANGE, changes)


def repair_late_sightings(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    grace_seconds: int = GRACE_SECONDS,
) -> DataFrame:
    """Repair each sentry's first block sighting with late-arriving rows and report the changes.

    A row is late if it was stored more than ``grace_seconds`` after its slot began. If the table
    has not been built yet, it is first built from the on-time rows.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sightings = sources.read(feeds.BLOCK_SIGHTINGS)
    store = warehouse.store(BLOCK_FIRST_SEEN)
    is_on_time = seconds_before(UPDATED, grace_seconds) <= col(SLOT_TIME)
    if not (store.dataset.folder / _BUILT).exists():
        store.write(
            get_first_sightings(sightings.filter(is_on_time), [SENTRY], BLOCK_ORDER)
        )
        store.dataset.folder.mark(_BUILT)
    repaired = repair_first_seen(sources, warehouse, sightings.filter(~is_on_time))
    return repaired.select(*BLOCK_FIRST_SEEN.key, *BLOCK_ORDER, "change")


def merge_address_access_history(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    live_since: Bound = "2025-01-01",
) -> DataFrame:
    """Merge historical accesses into an account lifetime table that starts at ``live_since``.

    Accesses stored at or after ``live_since`` are written first. Earlier accesses are then merged
    as a backfill, and the result reports what the merge changed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    accesses = Sources(spark, source_dir).read(feeds.ACCOUNT_ACCESSES)
    is_live = col(UPDATED) >= BY_SLOT_TIME.value(to_position(live_since))
    warehouse.store(ACCOUNT_ACCESS_RANGE).write(
        account_lifetimes(accesses.filter(is_live))
    )
    return merge_account_accesses(warehouse, accesses.filter(~is_live))


def _with_stored_row(incoming: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Add ``stored``, a struct of the existing row with the same key, or null if there is none."""
    existing = stored.select(*table.key, struct(*table.fields).alias("stored"))
    return incoming.join(existing, list(table.key), "left")


def _classify_change(*, new: str, altered: str, if_altered: Column) -> Column:
    change_type = when(col("stored").isNull(), new).when(if_altered, altered)
    return change_type.otherwise(UNCHANGED).alias("change")


def _read_with_changes(
    warehouse: Warehouse, table: Table, changes: DataFrame
) -> DataFrame:
    change_types = changes.select(*table.key, "change")
    return (
        warehouse.read(table)
        .join(change_types, list(table.key), "left")
        .fillna(UNCHANGED, ["change"])
    )
