SELECT meta_network_name, lower(address) AS address, min(block_number) AS first_block_number,
    max(block_number) AS last_block_number, CASE
        WHEN count(live_block) = 0 THEN 'inserted'
        WHEN min(live_block) > first_block_number OR max(live_block) < last_block_number
            THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM (
    SELECT *, if(updated_date_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00', block_number, NULL)
        AS live_block
    FROM state_accesses)
GROUP BY 1, 2
