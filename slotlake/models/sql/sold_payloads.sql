-- Each delivered payload, with its relays, its terms and what was bid for it.
WITH deliveries AS (
    SELECT * FROM relay_traces WHERE feed = 'mev_relay_proposer_payload_delivered'
), relays AS (
    SELECT meta_network_name, block_hash, list_sort(list(DISTINCT relay_name)) AS relay_names
    FROM deliveries GROUP BY ALL
), bids AS (
    SELECT meta_network_name, block_hash, nullif(max(value), 0) AS value,
        make_timestamptz(nullif(min(timestamp_ms), 0) * 1000) AS earliest_bid_date_time
    FROM relay_traces WHERE feed = 'mev_relay_bid_trace' GROUP BY ALL
)
SELECT DISTINCT ON (meta_network_name, block_hash)
    meta_network_name, block_hash, earliest_bid_date_time, relay_names, builder_pubkey,
    proposer_pubkey, proposer_fee_recipient, gas_limit, gas_used, bids.value, num_tx
FROM deliveries
JOIN relays USING (meta_network_name, block_hash)
LEFT JOIN bids USING (meta_network_name, block_hash)
ORDER BY builder_pubkey, proposer_pubkey, proposer_fee_recipient, gas_limit, gas_used, num_tx
