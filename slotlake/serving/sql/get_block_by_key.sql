SELECT DISTINCT ON (meta_network_name)
    meta_network_name, slot, slot_start_date_time, epoch, epoch_start_date_time,
    block_root, parent_root, proposer_index, block_total_bytes
FROM {{fct_block_head}}
WHERE epoch(slot_start_date_time) = 1735689583
ORDER BY slot, block_root
