SELECT meta_network_name, slot, slot_start_date_time, epoch, epoch_start_date_time,
    block_root, status
FROM {{fct_block}}
