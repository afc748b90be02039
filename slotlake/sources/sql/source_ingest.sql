WITH loaded (table_name, feed, position, updated_date_time) AS (
    SELECT 'attestation_sightings', feed, slot, updated_date_time FROM attestation_sightings
    UNION ALL
    SELECT 'block_sightings', feed, slot, updated_date_time FROM block_sightings
    UNION ALL
    SELECT 'blob_sidecars', feed, slot, updated_date_time FROM blob_sidecars
    UNION ALL
    SELECT 'beacon_blocks', feed, slot, updated_date_time FROM beacon_blocks
    UNION ALL
    SELECT 'proposer_duties', feed, slot, updated_date_time FROM proposer_duties
    UNION ALL
    SELECT 'beacon_committees', feed, slot, updated_date_time FROM beacon_committees
    UNION ALL
    SELECT 'included_attestations', feed, slot, updated_date_time FROM included_attestations
    UNION ALL
    SELECT 'relay_traces', feed, slot, updated_date_time FROM relay_traces
    UNION ALL
    SELECT 'state_accesses', feed, block_number, updated_date_time FROM state_accesses
)
SELECT table_name, feed, 'mainnet' AS meta_network_name, count(*) AS row_count,
    min(position) AS min_position, max(position) AS max_position,
    count(DISTINCT position) AS position_count, max(updated_date_time) AS last_updated
FROM loaded
GROUP BY table_name, feed
