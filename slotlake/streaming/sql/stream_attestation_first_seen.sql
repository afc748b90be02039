SELECT meta_network_name, source, slot, slot_start_date_time, epoch, epoch_start_date_time,
    seen_slot_start_diff, block_root, attesting_validator_index,
    attesting_validator_committee_index, meta_client_name
FROM {{int_attestation_first_seen}}
