WITH votes AS (
    SELECT *, (beacon_block_root, source_epoch, source_root, target_epoch, target_root) AS content
    FROM (FROM {{single_votes}} UNION ALL BY NAME FROM {{on_chain_votes}})
)
SELECT meta_network_name, slot, attesting_validator_index, count(DISTINCT content) AS vote_count,
    count(DISTINCT content) FILTER (block_slot IS NOT NULL) AS included_count,
    list_sort(list(DISTINCT beacon_block_root)) AS block_roots
FROM votes
GROUP BY ALL
HAVING vote_count > 1
