SELECT meta_network_name, source, slot, slot_start_date_time, epoch, epoch_start_date_time,
    seen_slot_start_diff, block_root, username, node_id, classification, meta_client_name
FROM {{fct_block_first_seen_by_node}}
