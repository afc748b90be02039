SELECT meta_network_name, lower(address) AS address, min(block_number) AS first_block_number,
    max(block_number) AS last_block_number
FROM state_accesses
GROUP BY 1, 2
