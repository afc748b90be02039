-- Who is due to vote in each slot, by the committees that most sentries reported.
SELECT meta_network_name, slot, min(slot_start_date_time) AS slot_start_date_time,
    min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time,
    attesting_validator_index
FROM (
    SELECT *, unnest(validators) AS attesting_validator_index
    FROM {{int_beacon_committee_head}})
GROUP BY ALL
