-- Every source row that belongs to a slot.
SELECT meta_network_name, feed, slot, slot_start_date_time, updated_date_time
FROM (
    FROM attestation_sightings
    UNION ALL BY NAME FROM block_sightings
    UNION ALL BY NAME FROM blob_sidecars
    UNION ALL BY NAME FROM beacon_blocks
    UNION ALL BY NAME FROM proposer_duties
    UNION ALL BY NAME FROM beacon_committees
    UNION ALL BY NAME FROM included_attestations
    UNION ALL BY NAME FROM relay_traces)
