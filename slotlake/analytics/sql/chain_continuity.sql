WITH RECURSIVE tree AS MATERIALIZED {{block_tree}},
walk AS (
    SELECT meta_network_name, block_root, slot, block_root AS anchor_root, slot AS anchor_slot,
        0::BIGINT AS height
    FROM tree WHERE parent IS NULL
    UNION ALL
    SELECT tree.meta_network_name, tree.block_root, tree.slot, anchor_root, anchor_slot, height + 1
    FROM walk
    JOIN tree ON tree.meta_network_name = walk.meta_network_name AND parent = walk.block_root
)
SELECT *, count(*) OVER (PARTITION BY meta_network_name, anchor_root) AS segment_blocks FROM walk
