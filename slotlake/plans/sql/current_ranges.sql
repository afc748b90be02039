-- The newest version of each ledger range.
SELECT DISTINCT ON (meta_network_name, table_name, start_position)
    *, start_position + interval_size AS end_position
FROM progress_ledger
ORDER BY updated_date_time DESC, interval_size DESC
