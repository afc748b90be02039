SELECT d.meta_network_name,
    to_timestamp(floor(epoch(slot_start_date_time) / 3600) * 3600) AS hour_start,
    coalesce(source, 'unknown') AS entity, count(*) AS duties, count(distance) AS included,
    count(distance) / count(*) AS participation, avg(distance) AS mean_inclusion_distance
FROM {{duty_records}} d
LEFT JOIN {{dim_node}} o
    ON o.meta_network_name = d.meta_network_name AND validator_index = attesting_validator_index
GROUP BY ALL
