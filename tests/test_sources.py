"""Test ingestion, export and compaction of source files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotlake.columns import NETWORK
from slotlake.sources import feeds, schemas
from slotlake.sources.compact import source_compact
from slotlake.sources.export import export_source_range
from slotlake.sources.footers import SourceError
from slotlake.sources.ingest import ingest, ingest_tables
from slotlake.sources.reader import Sources, WarehouseSources
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)


def test_ingested_rows_match_raw_rows(spark, messy_dir, warehouse):
    warehouse_sources = ingest_tables(
        Sources(spark, messy_dir), warehouse, schemas.FEED_TABLES, "testnet"
    )
    for table in schemas.FEED_TABLES:
        expected = run_sql(
            messy_dir, f"SELECT * REPLACE ('testnet' AS {NETWORK}) FROM {table.name}"
        )
        assert_same_rows(warehouse_sources.table(table).toArrow(), expected)


def without(column):
    return lambda table: table.drop_columns(column)


# Each case intentionally breaks the schema in a copy of a valid file.
@pytest.mark.parametrize(
    "table, damage, complaint",
    [
        (
            schemas.RELAY_TRACES,
            without("timestamp_ms"),
            "bad.parquet lacks the column timestamp",
        ),
        (schemas.RELAY_TRACES, without("value"), "lacks the column value"),
        (schemas.RELAY_TRACES, without("relay_name"), "lacks the column relay_name"),
        (
            schemas.RELAY_TRACES,
            without("updated_date_time"),
            "lacks the column updated_date_time",
        ),
        (
            schemas.BEACON_COMMITTEES,
            without("validators"),
            "lacks the column validators",
        ),
        (
            schemas.BLOCK_SIGHTINGS,
            without("meta_client_geo_latitude"),
            "lacks the column meta_",
        ),
        (
            schemas.RELAY_TRACES,
            lambda t: t.append_column("extra", t["slot"]),
            "add ..extra",
        ),
        (
            schemas.RELAY_TRACES,
            lambda t: t.set_column(0, "slot", t["slot"].cast(pa.string())),
            "CANNOT_MERGE",
        ),
    ],
)
def test_schema_mismatch_in_one_file_fails_entire_load(
    spark, messy_dir, warehouse, tmp_path, table, damage, complaint
):
    (valid_file,) = list_data_files(f"{messy_dir}/{table.name}.parquet")
    pq.write_table(damage(pq.read_table(valid_file)), tmp_path / "bad.parquet")
    warehouse_sources = WarehouseSources(Sources(spark, messy_dir), warehouse)
    with pytest.raises(Exception, match=complaint):
        ingest(warehouse_sources, table, str(valid_file), str(tmp_path / "bad.parquet"))
    assert warehouse_sources.table(table).isEmpty()


@pytest.mark.parametrize("value", [-1, 1 - 10**18])
def test_valid_values_do_not_trigger_missing_column_error(
    spark, telemetry, warehouse, value
):
    for _ in range(2):
        telemetry.add(feeds.RELAY_BID, 1, value=value, timestamp_ms=None)
        source_dir = telemetry.deliver()
    warehouse_sources = ingest_tables(
        Sources(spark, source_dir), warehouse, [schemas.RELAY_TRACES]
    )
    assert (
        collect_sorted_rows(warehouse_sources.table(schemas.RELAY_TRACES), "value")
        == [(value,)] * 2
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="relay_traces is absent"):
        Sources(spark, str(tmp_path)).read(feeds.BIDS)


def test_export_preserves_full_rows_and_overwrites_on_rerun(spark, telemetry, tmp_path):
    for block, feed in [
        (1, feeds.NONCE_READS),
        (2, feeds.CONTRACTS),
        (2, feeds.CONTRACTS),
    ]:
        telemetry.add(feed, block, address="0xAb", slot_key=None)
    telemetry.add(feeds.CONTRACTS, 2, network="Mainnet")
    source_dir = telemetry.deliver()
    output_dir = tmp_path / "export"
    options = {
        "tables": ["state_accesses"],
        "column": "block_number",
        "output_dir": str(output_dir),
    }

    first_run_df = export_source_range(spark, source_dir, start=1, end=2, **options)
    assert collect_sorted_rows(first_run_df, "feed", "row_count") == [
        (feeds.CONTRACTS, 2),
        (feeds.NONCE_READS, 1),
    ]
    second_run_df = export_source_range(spark, source_dir, start=2, end=2, **options)
    assert collect_sorted_rows(second_run_df, "feed", "row_count") == [
        (feeds.CONTRACTS, 2)
    ]

    exported_table = pq.read_table(
        output_dir / "state_accesses" / f"dataset={feeds.CONTRACTS}"
    )
    expected_sql = (
        f"FROM state_accesses WHERE block_number = 2 AND {NETWORK} = 'mainnet'"
    )
    assert_same_rows(exported_table, run_sql(source_dir, expected_sql))


def test_compaction_is_idempotent(spark, messy_dir, tmp_path):
    files_before = list_data_files(messy_dir)
    first_run_df = source_compact(spark, messy_dir, output_dir=str(tmp_path))
    assert_matches_sql(first_run_df, messy_dir, "source_compact")
    assert_same_rows(
        source_compact(spark, str(tmp_path)).toArrow(), first_run_df.toArrow()
    )
    assert list_data_files(messy_dir) == files_before
    partitions = Path(tmp_path).glob(
        f"attestation_sightings.parquet/{NETWORK}=mainnet/*"
    )
    assert sorted(partition.name[-7:] for partition in partitions) == [
        "2024-12",
        "2025-01",
        "2026-01",
    ]


def test_compaction_rejects_overwriting_input(spark, messy_dir):
    with pytest.raises(ValueError, match="input"):
        source_compact(spark, messy_dir, output_dir=f"file:{messy_dir}/")
