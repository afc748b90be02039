SELECT meta_network_name, slot, slot_start_date_time, epoch, epoch_start_date_time,
    block_root, blob_index, meta_client_name, seen_slot_start_diff
FROM {{fct_block_blob_first_seen_by_node}}
