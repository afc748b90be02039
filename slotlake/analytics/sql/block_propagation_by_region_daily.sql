WITH firsts AS (
    SELECT meta_network_name, meta_client_name, min(slot_start_date_time) AS slot_start_date_time,
        min(propagation_slot_start_diff) AS delay,
        first(meta_client_geo_continent_code
            ORDER BY propagation_slot_start_diff, feed, block_root, meta_client_geo_continent_code
        ) AS continent_code
    FROM block_sightings
    GROUP BY meta_network_name, slot, meta_client_name
)
SELECT meta_network_name, (slot_start_date_time AT TIME ZONE 'UTC')::DATE AS day, continent_code,
    count(*) AS sighting_count, count(DISTINCT meta_client_name) AS sentry_count,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_ms,
    max(delay) AS max_ms
FROM firsts
GROUP BY ALL
