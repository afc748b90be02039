SELECT meta_network_name, place // 10000 + 1 AS page, place % 10000 + 1 AS page_row,
    address, slot_key, block_number
FROM (
    SELECT *, row_number() OVER (PARTITION BY meta_network_name ORDER BY address, slot_key) - 1
        AS place
    FROM {{int_address_storage_slot_last_access}})
