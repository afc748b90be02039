-- Who was due to vote in each finalized slot.
SELECT meta_network_name, slot, min(slot_start_date_time) AS slot_start_date_time,
    min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time,
    attesting_validator_index
FROM (
    SELECT *, unnest(validators) AS attesting_validator_index
    FROM beacon_committees WHERE feed = 'canonical_beacon_committee')
GROUP BY ALL
