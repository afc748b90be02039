SELECT meta_network_name, validator_index, name,
    coalesce(entries['cloud'], '') AS cloud, coalesce(entries['region'], '') AS region
FROM (SELECT *, map_from_entries(attributes) AS entries FROM {{dim_node}})
WHERE validator_index >= 0 AND map_contains(entries, 'cores')
    AND (map_contains(entries, 'cloud') OR map_contains(entries, 'region'))
    AND NOT map_contains(entries, 'retired') AND cloud <> 'metal' AND region NOT LIKE 'west%'
