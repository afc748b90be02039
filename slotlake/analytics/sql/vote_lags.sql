-- How far each sentry trailed the first one to see a vote.
SELECT meta_network_name, meta_client_name, count(*) OVER vote AS witnesses,
    min(propagation_slot_start_diff) - min(min(propagation_slot_start_diff)) OVER vote AS lag
FROM {{single_votes}}
GROUP BY meta_network_name, slot, attesting_validator_index, meta_client_name
WINDOW vote AS (PARTITION BY meta_network_name, slot, attesting_validator_index)
