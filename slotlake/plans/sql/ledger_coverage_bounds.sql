SELECT meta_network_name, table_name, min(start_position) AS min_position,
    max(end_position) AS max_position, count(*) AS range_count
FROM {{current_ranges}}
GROUP BY ALL
