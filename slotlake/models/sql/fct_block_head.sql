SELECT meta_network_name, slot, min(slot_start_date_time) AS slot_start_date_time,
    min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time, block_root,
    arg_max(block_version, (updated_date_time, block_version)) AS block_version,
    arg_max(block_total_bytes, (updated_date_time, block_total_bytes)) AS block_total_bytes,
    arg_max(block_total_bytes_compressed,
        (updated_date_time, block_total_bytes_compressed))
        AS block_total_bytes_compressed,
    arg_max(parent_root, (updated_date_time, parent_root)) AS parent_root,
    arg_max(state_root, (updated_date_time, state_root)) AS state_root,
    arg_max(proposer_index, (updated_date_time, proposer_index)) AS proposer_index,
    arg_max(eth1_data_block_hash,
        (updated_date_time, eth1_data_block_hash))
        AS eth1_data_block_hash,
    arg_max(eth1_data_deposit_root,
        (updated_date_time, eth1_data_deposit_root))
        AS eth1_data_deposit_root,
    arg_max(execution_payload_block_hash,
        (updated_date_time, execution_payload_block_hash))
        AS execution_payload_block_hash,
    arg_max(execution_payload_block_number,
        (updated_date_time, execution_payload_block_number))
        AS execution_payload_block_number,
    arg_max(execution_payload_fee_recipient,
        (updated_date_time, execution_payload_fee_recipient))
        AS execution_payload_fee_recipient,
    arg_max(execution_payload_base_fee_per_gas,
        (updated_date_time, execution_payload_base_fee_per_gas))
        AS execution_payload_base_fee_per_gas,
    arg_max(execution_payload_blob_gas_used,
        (updated_date_time, execution_payload_blob_gas_used))
        AS execution_payload_blob_gas_used,
    arg_max(execution_payload_excess_blob_gas,
        (updated_date_time, execution_payload_excess_blob_gas))
        AS execution_payload_excess_blob_gas,
    arg_max(execution_payload_gas_limit,
        (updated_date_time, execution_payload_gas_limit))
        AS execution_payload_gas_limit,
    arg_max(execution_payload_gas_used,
        (updated_date_time, execution_payload_gas_used))
        AS execution_payload_gas_used,
    arg_max(execution_payload_state_root,
        (updated_date_time, execution_payload_state_root))
        AS execution_payload_state_root,
    arg_max(execution_payload_parent_hash,
        (updated_date_time, execution_payload_parent_hash))
        AS execution_payload_parent_hash,
    arg_max(execution_payload_transactions_count,
        (updated_date_time, execution_payload_transactions_count))
        AS execution_payload_transactions_count,
    arg_max(execution_payload_transactions_total_bytes,
        (updated_date_time, execution_payload_transactions_total_bytes))
        AS execution_payload_transactions_total_bytes,
    arg_max(execution_payload_transactions_total_bytes_compressed,
        (updated_date_time, execution_payload_transactions_total_bytes_compressed))
        AS execution_payload_transactions_total_bytes_compressed
FROM beacon_blocks
WHERE feed = 'beacon_api_eth_v2_beacon_block'
GROUP BY meta_network_name, slot, block_root
