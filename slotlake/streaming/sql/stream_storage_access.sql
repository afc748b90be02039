SELECT meta_network_name, address, slot_key,
    firsts.block_number AS first_block_number, firsts.value AS first_access_value,
    lasts.block_number AS last_block_number, lasts.value AS last_access_value
FROM {{int_address_storage_slot_first_access}} firsts
JOIN {{int_address_storage_slot_last_access}} lasts USING (meta_network_name, address, slot_key)
