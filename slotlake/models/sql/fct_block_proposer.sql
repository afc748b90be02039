SELECT finalized.* REPLACE (coalesce(finalized.block_root, sighted.block_root) AS block_root),
    CASE
        WHEN finalized.block_root IS NOT NULL THEN 'canonical'
        WHEN sighted.block_root IS NOT NULL THEN 'orphaned'
        ELSE 'missed'
    END AS status
FROM {{int_block_proposer_canonical}} finalized
LEFT JOIN {{sighted_roots}} sighted USING (meta_network_name, slot)
