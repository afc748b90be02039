WITH kinds AS (
    SELECT ['votes'] AS kinds, * FROM attestation_sightings
    UNION ALL BY NAME SELECT ['included'] AS kinds, * FROM included_attestations
    UNION ALL BY NAME SELECT ['sightings', if(feed != 'beacon_api_eth_v1_events_head', 'arrivals', '')]
        AS kinds, * FROM block_sightings
    UNION ALL BY NAME SELECT [feed, if(feed != 'canonical_beacon_blob_sidecar', 'sidecars', '')]
        AS kinds, * FROM blob_sidecars
    UNION ALL BY NAME SELECT [feed] AS kinds, * FROM beacon_blocks
    UNION ALL BY NAME SELECT [feed] AS kinds, * FROM proposer_duties
    UNION ALL BY NAME SELECT [feed] AS kinds, * FROM beacon_committees
    UNION ALL BY NAME SELECT [feed, 'traces'] AS kinds, * EXCLUDE (value) FROM relay_traces
    UNION ALL BY NAME SELECT ['accounts', if(feed LIKE '%storage%', 'storage', '')] AS kinds, *
        FROM state_accesses
), source_rows AS MATERIALIZED (
    SELECT DISTINCT unnest(kinds) AS kind, meta_network_name, updated_date_time AS arrived,
        coalesce(block_number, epoch(slot_start_date_time)::BIGINT) AS position,
        coalesce(block_root, block_hash) AS key
    FROM kinds
), own_slot AS (
    SELECT kind, meta_network_name, position, min(arrived) AS earliest, max(arrived) AS arrived
    FROM source_rows GROUP BY ALL
), frontiers (cause, live, finalized) AS (
    VALUES ('block finality', 'beacon_api_eth_v2_beacon_block', 'canonical_beacon_block'),
        ('blob finality', 'sidecars', 'canonical_beacon_blob_sidecar')
), decided AS (
    -- A live slot is decided when the first finalized row of that or a later slot arrives.
    SELECT cause, held.meta_network_name, held.position, min(later.earliest)
    FROM frontiers JOIN own_slot held ON held.kind = live
    JOIN own_slot later ON later.kind = finalized
        AND later.meta_network_name = held.meta_network_name AND later.position >= held.position
    GROUP BY ALL
), seekers AS (
    SELECT 'sighted root' AS cause, meta_network_name,
        min(slot_start_date_time) AS slot_start_date_time, beacon_block_root AS key
    FROM attestation_sightings WHERE aggregation_bits = '' AND attesting_validator_index IS NOT NULL
    GROUP BY meta_network_name, slot, key
    UNION SELECT 'known root', meta_network_name, min(slot_start_date_time), beacon_block_root
    FROM included_attestations WHERE len(validators) > 0
    GROUP BY meta_network_name, slot, beacon_block_root
    UNION SELECT 'live hash', meta_network_name, slot_start_date_time, execution_payload_block_hash
    FROM {{fct_block_head}}
    UNION SELECT 'final hash', meta_network_name, slot_start_date_time, execution_payload_block_hash
    FROM {{int_block_canonical}}
    UNION SELECT 'any hash', meta_network_name, slot_start_date_time, execution_payload_block_hash
    FROM {{fct_block}}
), matches (cause, offered_by, changed_by) AS (
    VALUES ('sighted root', ['arrivals'], ['arrivals']),
        ('known root', ['arrivals', 'canonical_beacon_block'],
            ['arrivals', 'canonical_beacon_block', 'canonical_beacon_proposer_duty']),
        ('live hash', ['traces'], ['traces']),
        ('final hash', ['traces'], ['traces']),
        ('any hash', ['traces'], ['traces'])
), offers AS (
    SELECT DISTINCT cause, meta_network_name, position, key
    FROM (SELECT cause, unnest(offered_by) AS kind FROM matches) JOIN source_rows USING (kind)
), changes AS (
    SELECT cause, meta_network_name, position, arrived
    FROM (SELECT cause, unnest(changed_by) AS kind FROM matches) JOIN own_slot USING (kind)
), arrivals AS (
    SELECT kind, meta_network_name, position, arrived FROM own_slot
    UNION ALL FROM decided
    UNION ALL SELECT cause, meta_network_name, epoch(slot_start_date_time)::BIGINT, arrived
    FROM offers JOIN changes USING (cause, meta_network_name, position)
    JOIN seekers USING (cause, meta_network_name, key)
), inputs (table_names, kinds) AS (
    VALUES (['fct_block_head', 'fct_block', 'fct_block_mev_head', 'fct_block_mev'],
            ['beacon_api_eth_v2_beacon_block']),
        (['int_block_canonical', 'fct_block', 'int_block_mev_canonical', 'fct_block_mev'],
            ['canonical_beacon_block']),
        (['fct_block', 'fct_block_mev'], ['block finality']),
        (['fct_block_mev_head'], ['live hash']),
        (['int_block_mev_canonical'], ['final hash']),
        (['fct_block_mev'], ['any hash']),
        (['fct_prepared_block'], ['beacon_api_eth_v3_validator_block']),
        (['fct_block_proposer_head', 'fct_block_proposer_entity', 'fct_attestation_correctness_head'],
            ['beacon_api_eth_v1_proposer_duty', 'arrivals']),
        (['int_block_proposer_canonical', 'fct_block_proposer', 'fct_attestation_correctness_canonical'],
            ['canonical_beacon_proposer_duty', 'canonical_beacon_block']),
        (['fct_block_proposer'], ['arrivals']),
        (['fct_block_blob_count_head', 'fct_block_blob_count'], ['sidecars']),
        (['int_block_blob_count_canonical', 'fct_block_blob_count'], ['canonical_beacon_blob_sidecar']),
        (['fct_block_blob_count'], ['blob finality']),
        (['fct_block_first_seen_by_node'], ['sightings']),
        (['fct_block_blob_first_seen_by_node'], ['beacon_api_eth_v1_events_blob_sidecar']),
        (['int_attestation_first_seen', 'fct_attestation_first_seen_chunked_50ms'], ['votes']),
        (['int_beacon_committee_head'], ['beacon_api_eth_v1_beacon_committee']),
        (['int_attestation_attested_head', 'fct_attestation_correctness_head',
            'fct_attestation_correctness_by_validator_head'],
            ['votes', 'beacon_api_eth_v1_beacon_committee']),
        (['int_attestation_attested_canonical', 'fct_attestation_correctness_canonical',
            'fct_attestation_correctness_by_validator_canonical'],
            ['included', 'canonical_beacon_committee']),
        (['fct_attestation_correctness_by_validator_head'], ['sighted root']),
        (['fct_attestation_correctness_by_validator_canonical'], ['known root']),
        (['fct_mev_bid_count_by_relay', 'fct_mev_bid_count_by_builder',
            'fct_mev_bid_highest_value_by_builder_chunked_50ms'], ['mev_relay_bid_trace']),
        (['int_address_first_access', 'int_address_last_access'], ['accounts']),
        (['int_address_storage_slot_first_access', 'int_address_storage_slot_last_access'],
            ['storage'])
), table_inputs AS (
    SELECT table_name, unnest(kinds) AS kind
    FROM (SELECT unnest(table_names) AS table_name, kinds FROM inputs)
)
SELECT meta_network_name, table_name, start_position, interval_size,
    updated_date_time AS processed, max(arrived) AS last_arrival,
    count(DISTINCT position) AS stale_positions
FROM arrivals JOIN table_inputs USING (kind)
JOIN {{current_ranges}} ranges USING (meta_network_name, table_name)
WHERE position BETWEEN start_position AND end_position AND arrived > updated_date_time
GROUP BY ALL
