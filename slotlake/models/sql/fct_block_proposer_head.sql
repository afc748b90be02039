WITH duties AS (
    SELECT * FROM proposer_duties WHERE feed = 'beacon_api_eth_v1_proposer_duty'
), blocks AS (
    SELECT meta_network_name, slot, block_root, min(slot_start_date_time) AS slot_start_date_time,
        min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time,
        max(proposer_index) FILTER (feed = 'libp2p_gossipsub_beacon_block') AS proposer_index
    FROM block_sightings
    WHERE feed <> 'beacon_api_eth_v1_events_head'
    GROUP BY ALL
), pairs AS (
    SELECT meta_network_name, slot,
        coalesce(d.slot_start_date_time, b.slot_start_date_time) AS slot_start_date_time,
        coalesce(d.epoch, b.epoch) AS epoch,
        coalesce(d.epoch_start_date_time, b.epoch_start_date_time) AS epoch_start_date_time,
        coalesce(d.proposer_validator_index, b.proposer_index, 0) AS proposer_validator_index,
        coalesce(d.proposer_pubkey, '') AS proposer_pubkey, nullif(b.block_root, '') AS block_root
    FROM duties d FULL JOIN blocks b USING (meta_network_name, slot)
)
SELECT meta_network_name, slot, min(slot_start_date_time) AS slot_start_date_time,
    min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time,
    proposer_validator_index, min(proposer_pubkey) AS proposer_pubkey,
    first(block_root ORDER BY proposer_pubkey, block_root NULLS LAST) AS block_root
FROM pairs
GROUP BY meta_network_name, slot, proposer_validator_index
