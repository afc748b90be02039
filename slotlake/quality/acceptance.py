"""End-to-end warehouse acceptance test: ingest sources, build tables and validate row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotlake.models import access, auctions, correctness, propagation, proposers
from slotlake.models.catalog import build_order
from slotlake.models.model import Model, get_source_tables
from slotlake.models.votes import explode_validators, filter_unaggregated_votes
from slotlake.operators.grouping import union_by_name
from slotlake.plans.build import build
from slotlake.quality.assertions import PASSED, Assertion, run_assertions
from slotlake.session import run_in_parallel
from slotlake.sources import feeds
from slotlake.sources.ingest import ingest_tables
from slotlake.sources.reader import Sources
from slotlake.storage.warehouse import Warehouse


class AcceptanceFailure(Exception):
    """Raised when any assertion does not pass. ``report`` holds the results of all assertions."""

    def __init__(self, report: DataFrame, failures: list):
        messages = [
            f"{r.table_name} has {r.actual} rows, expected {r.expected}"
            for r in failures
        ]
        super().__init__("; ".join(messages))
        self.report = report


def get_expected_keys(sources: Sources) -> dict[Model, DataFrame]:
    """Map one model per subject area to the source rows whose distinct keys it must contain."""
    return {
        proposers.SLOT_OUTCOME: union_by_name(
            sources.read(feeds.FINALIZED_PROPOSER_DUTIES),
            sources.read(feeds.FINALIZED_BLOCKS),
        ),
        correctness.FINALIZED_DUTY_RESULT: explode_validators(
            sources.read(feeds.FINALIZED_COMMITTEES)
        ),
        propagation.FIRST_VOTE_SIGHTING: filter_unaggregated_votes(
            sources.read(feeds.VOTE_SIGHTINGS)
        ),
        auctions.BUILDER_BID_COUNT: sources.read(feeds.BIDS),
        access.LAST_ACCOUNT_ACCESS: access.normalize_account_accesses(
            sources.read(feeds.ACCOUNT_ACCESSES)
        ),
    }


def check_row_counts(
    warehouse: Warehouse, expected_keys: dict[Model, DataFrame]
) -> DataFrame:
    """Check each table's row count against its expected distinct key count; raise on a mismatch."""

    def build_row_count_assertion(model: Model) -> Assertion:
        expected_count = (
            expected_keys[model].select(*model.table.key).distinct().count()
        )
        sql = f"SELECT count(*) AS n FROM {model.name}"
        return Assertion(model.name, sql, {"n": str(expected_count)})

    tables = {model.name: warehouse.read(model.table) for model in expected_keys}
    assertions = run_in_parallel(
        warehouse.spark, build_row_count_assertion, expected_keys
    )
    report = run_assertions(warehouse.spark, tables, assertions).select(
        col("name").alias("table_name"),
        col("expected").cast("bigint"),
        col("actual").cast("bigint"),
        "status",
    )
    if failures := report.filter(col("status") != PASSED).collect():
        raise AcceptanceFailure(report, failures)
    return report


def run_acceptance_checks(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the source files, build five tables from the ingested data and check their row counts.

    Expected counts come from the raw files, so data loss at any stage is detected. Returns the
    five results if all pass; otherwise raises :class:`AcceptanceFailure` with the results attached.
    """
    raw_sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    expected_keys = get_expected_keys(raw_sources)
    models = build_order(model.name for model in expected_keys)
    build(
        ingest_tables(raw_sources, warehouse, get_source_tables(*models)),
        warehouse,
        models,
    )
    return check_row_counts(warehouse, expected_keys)
