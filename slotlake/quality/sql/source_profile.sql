WITH variants (table_name, meta_network_name, feed, position, copies) AS (
    SELECT 'attestation_sightings', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM attestation_sightings GROUP BY ALL)
    UNION ALL
    SELECT 'block_sightings', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM block_sightings GROUP BY ALL)
    UNION ALL
    SELECT 'blob_sidecars', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM blob_sidecars GROUP BY ALL)
    UNION ALL
    SELECT 'beacon_blocks', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM beacon_blocks GROUP BY ALL)
    UNION ALL
    SELECT 'proposer_duties', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM proposer_duties GROUP BY ALL)
    UNION ALL
    SELECT 'beacon_committees', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM beacon_committees GROUP BY ALL)
    UNION ALL
    SELECT 'included_attestations', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM included_attestations GROUP BY ALL)
    UNION ALL
    SELECT 'relay_traces', meta_network_name, feed, slot, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM relay_traces GROUP BY ALL)
    UNION ALL
    SELECT 'state_accesses', meta_network_name, feed, block_number, copies FROM (
        SELECT * EXCLUDE (updated_date_time), count(*) AS copies
        FROM state_accesses GROUP BY ALL)
)
SELECT table_name, meta_network_name, feed, sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows, min(position) AS min_position, max(position) AS max_position
FROM variants
GROUP BY ALL
