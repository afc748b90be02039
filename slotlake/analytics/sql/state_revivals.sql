WITH visits AS (
    SELECT meta_network_name, 'account' AS kind, lower(address) AS address, '' AS slot_key,
        block_number
    FROM state_accesses
    UNION
    SELECT meta_network_name, 'storage', lower(address), slot_key, block_number
    FROM state_accesses
    WHERE feed IN ('canonical_execution_storage_reads', 'canonical_execution_storage_diffs')
        AND slot_key IS NOT NULL AND value IS NOT NULL
), times AS (
    SELECT meta_network_name, execution_payload_block_number AS block_number,
        epoch(min(slot_start_date_time))::BIGINT AS second
    FROM beacon_blocks WHERE feed = 'canonical_beacon_block' GROUP BY ALL
)
SELECT meta_network_name, kind, address, slot_key, block_number,
    lag(block_number) OVER item AS previous_block_number,
    second - lag(second) OVER item AS idle_seconds
FROM visits LEFT JOIN times USING (meta_network_name, block_number)
WINDOW item AS (PARTITION BY meta_network_name, kind, address, slot_key ORDER BY block_number)
QUALIFY idle_seconds > 365 * 86400
