-- Each finalized duty with its earliest inclusion, null if it was missed.
SELECT duties.*, min(inclusion_distance) AS distance
FROM {{finalized_duties}} duties
LEFT JOIN {{on_chain_votes}} votes USING (meta_network_name, slot, attesting_validator_index)
GROUP BY ALL
