SELECT meta_network_name, table_name, start_position + interval_size AS gap_start,
    lead(start_position) OVER (
        PARTITION BY meta_network_name, table_name ORDER BY start_position) AS gap_end,
    gap_end - gap_start AS gap_size
FROM {{ledger_consolidate}}
QUALIFY gap_end IS NOT NULL
