WITH RECURSIVE orphans AS MATERIALIZED (
    SELECT * FROM {{block_tree}} tree
    WHERE NOT finalized AND slot <= (
        SELECT max(slot) FROM beacon_blocks
        WHERE feed = 'canonical_beacon_block' AND meta_network_name = tree.meta_network_name)
), walk AS (
    SELECT meta_network_name, block_root, slot, block_root AS branch_root,
        parent_root AS fork_point_root, 1::BIGINT AS depth
    FROM orphans o
    WHERE NOT EXISTS (
        FROM orphans p WHERE p.meta_network_name = o.meta_network_name AND p.block_root = o.parent)
    UNION ALL
    SELECT o.meta_network_name, o.block_root, o.slot, branch_root, fork_point_root, depth + 1
    FROM walk
    JOIN orphans o ON o.meta_network_name = walk.meta_network_name AND o.parent = walk.block_root
)
SELECT *, max(depth) OVER (PARTITION BY meta_network_name, branch_root) AS branch_depth FROM walk
