WITH votes AS (
    SELECT DISTINCT ON (meta_network_name, slot, attesting_validator_index) *
    FROM {{on_chain_votes}}
    ORDER BY inclusion_distance, beacon_block_root
)
SELECT DISTINCT ON (duties.meta_network_name, duties.slot, duties.attesting_validator_index)
    duties.meta_network_name, duties.slot, duties.attesting_validator_index,
    beacon_block_root AS block_root, duties.slot - blocks.slot AS slot_distance, inclusion_distance,
    if(beacon_block_root IS NULL, 'missed', coalesce(blocks.status, 'unknown')) AS status
FROM {{finalized_duties}} duties
LEFT JOIN votes USING (meta_network_name, slot, attesting_validator_index)
LEFT JOIN {{known_blocks}} blocks
    ON blocks.meta_network_name = duties.meta_network_name AND blocks.block_root = beacon_block_root
    AND blocks.epoch <= duties.epoch
    AND blocks.slot_start_date_time >= duties.epoch_start_date_time - INTERVAL 768 SECONDS
ORDER BY blocks.slot DESC
