WITH sightings AS (
    SELECT meta_network_name, slot, meta_client_name,
        min(propagation_slot_start_diff) AS seen_slot_start_diff,
        min(meta_consensus_version) AS meta_consensus_version,
        min(meta_client_geo_autonomous_system_organization) AS organization
    FROM block_sightings
    GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY organization DESC NULLS LAST, meta_network_name, slot, meta_client_name) AS page_row, *
FROM sightings
WHERE slot >= 0 AND meta_client_name LIKE 'pub-%' AND meta_client_name LIKE '%node_%'
    AND meta_client_name NOT LIKE '%/twin/%' AND meta_consensus_version LIKE '%.0'
QUALIFY page_row <= 10000
