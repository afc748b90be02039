WITH reported AS (
    SELECT DISTINCT meta_network_name, feed, slot FROM {{slot_rows}}
), neighbours AS (
    SELECT meta_network_name, feed, slot AS last_slot_before,
        lead(slot) OVER (PARTITION BY meta_network_name, feed ORDER BY slot) AS first_slot_after
    FROM reported
)
SELECT n.*, count(*) AS silent_slots
FROM neighbours n
JOIN (SELECT DISTINCT meta_network_name, slot FROM reported) r
    ON r.meta_network_name = n.meta_network_name
    AND slot > last_slot_before AND (slot < first_slot_after OR first_slot_after IS NULL)
GROUP BY ALL
