WITH RECURSIVE votes AS (
    SELECT meta_network_name, beacon_block_root AS block_root,
        count(DISTINCT (slot, attesting_validator_index)) AS votes
    FROM {{single_votes}} GROUP BY ALL
), tree AS MATERIALIZED (
    SELECT blocks.*, coalesce(votes, 0) AS direct_votes
    FROM {{block_tree}} blocks LEFT JOIN votes USING (meta_network_name, block_root)
), passed_up AS (
    SELECT meta_network_name, block_root, direct_votes AS votes FROM tree
    UNION ALL
    SELECT meta_network_name, parent, votes
    FROM passed_up JOIN tree USING (meta_network_name, block_root)
    WHERE parent IS NOT NULL
)
SELECT meta_network_name, block_root, slot, direct_votes, sum(votes)::BIGINT AS subtree_votes,
    sum(votes) = max(sum(votes)) OVER (PARTITION BY meta_network_name, parent_root) AS heaviest
FROM tree JOIN passed_up USING (meta_network_name, block_root)
GROUP BY meta_network_name, block_root, slot, direct_votes, parent_root
