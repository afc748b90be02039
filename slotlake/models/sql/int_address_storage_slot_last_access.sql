SELECT DISTINCT ON (meta_network_name, address, slot_key)
    meta_network_name, address, slot_key, block_number, value
FROM {{storage_accesses}}
ORDER BY block_number DESC, transaction_index DESC, internal_index DESC, value DESC
