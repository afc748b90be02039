WITH duties AS (
    SELECT * FROM proposer_duties WHERE feed = 'canonical_beacon_proposer_duty'
), blocks AS (
    SELECT * FROM beacon_blocks WHERE feed = 'canonical_beacon_block'
), slots AS (
    SELECT meta_network_name, slot, min(slot_start_date_time) AS slot_start_date_time,
        min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time
    FROM (FROM duties UNION ALL BY NAME FROM blocks)
    GROUP BY ALL
), duty AS (
    SELECT DISTINCT ON (meta_network_name, slot) *
    FROM duties ORDER BY proposer_validator_index, proposer_pubkey
), block AS (
    SELECT meta_network_name, slot, min(proposer_index) AS proposer_index,
        min(nullif(block_root, '')) AS block_root
    FROM blocks GROUP BY ALL
)
SELECT slots.*,
    coalesce(duty.proposer_validator_index, block.proposer_index) AS proposer_validator_index,
    coalesce(duty.proposer_pubkey, '') AS proposer_pubkey, block.block_root
FROM slots
LEFT JOIN duty USING (meta_network_name, slot)
LEFT JOIN block USING (meta_network_name, slot)
