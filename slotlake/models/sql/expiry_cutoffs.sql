-- Each network's first block of its last 365 finalized days.
SELECT meta_network_name, min(execution_payload_block_number) AS cutoff
FROM (
    SELECT * FROM beacon_blocks
    WHERE feed = 'canonical_beacon_block'
    QUALIFY max(epoch(slot_start_date_time)) OVER (PARTITION BY meta_network_name)
        - epoch(slot_start_date_time) <= 365 * 86400)
GROUP BY ALL
