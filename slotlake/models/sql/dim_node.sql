WITH documents AS (
    SELECT meta_network_name, CASE WHEN json_valid(document) THEN document ELSE '{}' END AS document
    FROM node_inventory
), nodes AS (
    SELECT meta_network_name,
        unnest(json_keys(document, '$.nodes')) AS name,
        unnest(json_extract(document, '$.nodes.*')) AS node,
        generate_subscripts(json_keys(document, '$.nodes'), 1) AS node_position
    FROM documents
), ranges AS (
    SELECT *, unnest(json_extract(node, '$.validatorRanges[*]')) AS bounds FROM nodes
), claims AS (
    SELECT *, unnest(generate_series(
        coalesce((bounds ->> 'start')::BIGINT, 0), coalesce((bounds ->> 'end')::BIGINT, 0)
    )) AS validator_index
    FROM ranges
), held AS (
    SELECT DISTINCT ON (meta_network_name, validator_index)
        meta_network_name, validator_index, name,
        json_extract_string(node, '$.groups[*]') AS groups,
        json_extract_string(node, '$.tags[*]') || ['source:inventory'] AS tags,
        list_sort(list_transform(
            list_zip(json_keys(node, '$.attributes'), json_extract_string(node, '$.attributes.*')),
            lambda entry: {'key': entry[1], 'value': coalesce(entry[2], 'null')}
        )) AS attributes,
        coalesce(node ->> 'source', 'unknown') AS source
    FROM claims
    ORDER BY node_position DESC
), listed AS (
    SELECT meta_network_name, validator_index,
        first(entity ORDER BY updated_date_time DESC, entity) AS entity
    FROM validator_entities
    GROUP BY ALL
)
SELECT * FROM held
UNION ALL
SELECT meta_network_name, validator_index, NULL, [], ['source:entities'], [], entity
FROM listed ANTI JOIN held USING (meta_network_name, validator_index)
