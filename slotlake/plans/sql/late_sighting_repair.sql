WITH firsts AS (
    SELECT meta_network_name, slot, meta_client_name, min(sighting) AS repaired,
        min(sighting) FILTER (updated_date_time <= slot_start_date_time + INTERVAL 60 SECONDS)
            AS on_time
    FROM (
        SELECT *, struct_pack(
            seen_slot_start_diff := propagation_slot_start_diff, source := feed,
            block_root := block_root
        ) AS sighting
        FROM block_sightings)
    GROUP BY ALL
)
SELECT meta_network_name, slot, meta_client_name, repaired.*, CASE
    WHEN on_time IS NULL THEN 'added'
    WHEN on_time <> repaired THEN 'corrected'
    ELSE 'unchanged'
END AS change
FROM firsts
