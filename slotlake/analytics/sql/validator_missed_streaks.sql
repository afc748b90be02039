WITH ahead AS (
    SELECT *, min(slot) FILTER (distance IS NOT NULL) OVER (
        PARTITION BY meta_network_name, attesting_validator_index ORDER BY slot DESC
    ) AS recovered_slot
    FROM {{duty_records}}
)
SELECT meta_network_name, attesting_validator_index AS validator_index, min(slot) AS first_slot,
    max(slot) AS last_slot, count(*) AS missed_duties, recovered_slot
FROM ahead
WHERE distance IS NULL
GROUP BY ALL
HAVING count(*) >= 2
