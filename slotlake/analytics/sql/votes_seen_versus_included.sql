SELECT meta_network_name, slot, count(*) AS duties,
    count(*) FILTER (seen AND included) AS seen_and_included,
    count(*) FILTER (seen AND NOT included) AS seen_only,
    count(*) FILTER (included AND NOT seen) AS included_only,
    count(*) FILTER (NOT seen AND NOT included) AS neither
FROM (
    SELECT *, distance IS NOT NULL AS included, EXISTS (
        FROM {{single_votes}} v
        WHERE v.meta_network_name = d.meta_network_name AND v.slot = d.slot
            AND v.attesting_validator_index = d.attesting_validator_index) AS seen
    FROM {{duty_records}} d)
GROUP BY ALL
