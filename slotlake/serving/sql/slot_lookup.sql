WITH slot_outcomes AS {{fct_block_proposer}},
slot_entities AS {{fct_block_proposer_entity}},
slot_tallies AS {{fct_attestation_correctness_canonical}},
block_blobs AS {{fct_block_blob_count}},
block_sales AS {{fct_block_mev}},
slot_spread AS (
    SELECT meta_network_name, slot, min(seen_slot_start_diff) AS first_seen_ms, count(*) AS sentries
    FROM {{fct_block_first_seen_by_node}} GROUP BY ALL
), slot_bids AS (
    SELECT meta_network_name, slot, sum(bid_total)::BIGINT AS bids
    FROM {{fct_mev_bid_count_by_relay}} GROUP BY ALL
), all_slots AS (
    SELECT meta_network_name, slot FROM slot_outcomes
    UNION SELECT meta_network_name, slot FROM slot_entities
    UNION SELECT meta_network_name, slot FROM slot_tallies
    UNION SELECT meta_network_name, slot FROM block_blobs
    UNION SELECT meta_network_name, slot FROM block_sales
    UNION SELECT meta_network_name, slot FROM slot_spread
    UNION SELECT meta_network_name, slot FROM slot_bids
)
SELECT meta_network_name, slot, proposer_validator_index, slot_outcomes.block_root,
    slot_outcomes.status, entity, votes_max, votes_head, votes_other, blob_count, relay_names, value,
    first_seen_ms, coalesce(sentries, 0) AS sentry_count, coalesce(bids, 0) AS bid_total
FROM all_slots
LEFT JOIN slot_outcomes USING (meta_network_name, slot)
LEFT JOIN block_blobs USING (meta_network_name, slot, block_root)
LEFT JOIN block_sales USING (meta_network_name, slot, block_root)
LEFT JOIN slot_entities USING (meta_network_name, slot)
LEFT JOIN slot_tallies USING (meta_network_name, slot)
LEFT JOIN slot_spread USING (meta_network_name, slot)
LEFT JOIN slot_bids USING (meta_network_name, slot)
