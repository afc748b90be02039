WITH blocks AS (
    SELECT meta_network_name, slot, block_root, meta_client_name, blob_count,
        min(propagation_slot_start_diff) AS block_seen_ms
    FROM block_sightings
    JOIN {{int_block_blob_count_canonical}} counts USING (meta_network_name, slot, block_root)
    GROUP BY ALL
), blobs AS (
    SELECT meta_network_name, slot, block_root, meta_client_name, blob_index,
        min(propagation_slot_start_diff) AS arrival
    FROM blob_sidecars
    WHERE feed IN ('beacon_api_eth_v1_events_blob_sidecar', 'libp2p_gossipsub_blob_sidecar')
    GROUP BY ALL
), waited AS (
    SELECT blocks.*, if(blob_index BETWEEN 0 AND blob_count - 1, arrival, NULL) AS arrival
    FROM blocks LEFT JOIN blobs USING (meta_network_name, slot, block_root, meta_client_name)
)
SELECT meta_network_name, slot, block_root, meta_client_name, blob_count,
    count(arrival) AS blobs_seen, block_seen_ms,
    if(blobs_seen >= blob_count, greatest(block_seen_ms, max(arrival)), NULL) AS available_ms
FROM waited
GROUP BY meta_network_name, slot, block_root, meta_client_name, blob_count, block_seen_ms
