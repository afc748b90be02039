SELECT p.meta_network_name, coalesce(source, 'unknown') AS entity, count(*) AS total_slots,
    count(*) FILTER (status = 'canonical') AS canonical_slots,
    count(*) FILTER (status = 'orphaned') AS orphaned_slots,
    count(*) FILTER (status = 'missed') AS missed_slots
FROM {{fct_block_proposer}} p
LEFT JOIN {{dim_node}} o
    ON o.meta_network_name = p.meta_network_name AND validator_index = proposer_validator_index
GROUP BY ALL
