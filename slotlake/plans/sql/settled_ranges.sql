WITH feeds AS (
    SELECT meta_network_name, feed, min(slot_start_date_time) AS first_time,
        max(slot_start_date_time) - to_seconds(if(feed ^@ 'canonical_', 0, 12)) AS last_time
    FROM (
        FROM beacon_blocks
        UNION ALL BY NAME FROM attestation_sightings
        UNION ALL BY NAME FROM beacon_committees
        UNION ALL BY NAME FROM relay_traces
        UNION ALL BY NAME FROM blob_sidecars)
    GROUP BY meta_network_name, feed
), needs (table_name, needed) AS (
    VALUES
        ('fct_block', ['beacon_api_eth_v2_beacon_block', 'canonical_beacon_block']),
        ('int_attestation_attested_head', [
            'beacon_api_eth_v1_events_attestation', 'libp2p_gossipsub_beacon_attestation',
            'beacon_api_eth_v1_beacon_committee']),
        ('int_block_mev_canonical', [
            'canonical_beacon_block', 'mev_relay_bid_trace',
            'mev_relay_proposer_payload_delivered'])
), ranges AS (
    SELECT meta_network_name, table_name, max(first_time) AS range_start,
        min(last_time) AS range_end
    FROM needs JOIN feeds ON list_contains(needed, feed)
    GROUP BY meta_network_name, table_name, needed
    HAVING count(*) = len(needed)
    UNION ALL
    SELECT meta_network_name, 'fct_block_blob_count_head', min(first_time), max(last_time)
    FROM feeds
    WHERE feed LIKE '%sidecar' AND feed <> 'canonical_beacon_blob_sidecar'
    GROUP BY meta_network_name
)
SELECT * FROM ranges WHERE range_start <= range_end
