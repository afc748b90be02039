WITH stacked AS (
    SELECT 'attestation_sightings' AS table_name, * FROM attestation_sightings
    UNION ALL BY NAME SELECT 'block_sightings' AS table_name, * FROM block_sightings
    UNION ALL BY NAME SELECT 'blob_sidecars' AS table_name, * FROM blob_sidecars
    UNION ALL BY NAME SELECT 'relay_traces' AS table_name, * FROM relay_traces
)
SELECT table_name, feed, slot, min(slot_start_date_time) AS slot_start_date_time,
    count(*) AS row_count, max(updated_date_time) AS last_updated
FROM stacked
WHERE meta_network_name = 'mainnet' AND slot_start_date_time
    BETWEEN TIMESTAMPTZ '2024-02-15 23:59:43+00' AND TIMESTAMPTZ '2025-01-01 00:00:07+00'
GROUP BY ALL
