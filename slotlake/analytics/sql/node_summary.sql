WITH owners AS {{dim_node}},
totals AS (
    SELECT meta_network_name, count(*) AS validator_count, count(DISTINCT name) AS node_count,
        list_unique(flatten(list(groups)))::BIGINT AS group_count,
        list_unique(flatten(list(tags)))::BIGINT AS tag_count
    FROM owners GROUP BY ALL
), largest AS (
    SELECT meta_network_name, list(name ORDER BY n DESC, name)[:5] AS names,
        list(n ORDER BY n DESC, name)[:5] AS sizes
    FROM (
        SELECT meta_network_name, name, count(*) AS n
        FROM owners WHERE name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT totals.*, coalesce(names, []) AS top_nodes, coalesce(sizes, []) AS top_node_validators
FROM totals LEFT JOIN largest USING (meta_network_name)
