SELECT meta_network_name, feed, slot, meta_client_name, attesting_validator_index,
    aggregation_bits, beacon_block_root, source_root, target_root,
    first(propagation_slot_start_diff ORDER BY updated_date_time DESC, propagation_slot_start_diff)
        AS propagation_slot_start_diff,
    max(updated_date_time) AS updated_date_time
FROM attestation_sightings
GROUP BY ALL
