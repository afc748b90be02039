WITH produced AS (
    SELECT DISTINCT meta_network_name, slot, true AS has_block
    FROM beacon_blocks WHERE feed = 'canonical_beacon_block' AND block_root <> ''
), days AS (
    SELECT meta_network_name, (slot_start_date_time AT TIME ZONE 'UTC')::DATE AS day,
        count(DISTINCT slot) AS slot_count,
        count(DISTINCT slot) FILTER (has_block) AS slots_with_block,
        count(*) AS duties, count(distance) AS included
    FROM {{duty_records}} records LEFT JOIN produced USING (meta_network_name, slot)
    GROUP BY ALL
)
SELECT *, included / duties AS participation, (
    SELECT sum(week.included) / sum(week.duties) FROM days week
    WHERE week.meta_network_name = days.meta_network_name
        AND week.day BETWEEN days.day - 6 AND days.day
) AS participation_last_7d
FROM days
