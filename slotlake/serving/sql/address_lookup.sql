WITH accounts AS (
    SELECT meta_network_name, lower(address) AS address,
        min(block_number) AS account_first_block, max(block_number) AS account_last_block
    FROM state_accesses GROUP BY 1, 2
), keys AS (
    SELECT meta_network_name, address, slot_key,
        firsts.block_number AS first_block_number, firsts.value AS first_value,
        lasts.block_number AS last_block_number, lasts.value AS last_value
    FROM {{int_address_storage_slot_first_access}} firsts
    JOIN {{int_address_storage_slot_last_access}} lasts USING (meta_network_name, address, slot_key)
)
SELECT meta_network_name, address, slot_key, account_first_block, account_last_block,
    first_block_number, first_value, last_block_number, last_value
FROM accounts LEFT JOIN keys USING (meta_network_name, address)
