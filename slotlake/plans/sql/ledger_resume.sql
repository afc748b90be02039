SELECT meta_network_name, slot, min(slot_start_date_time) AS slot_start_date_time,
    min(epoch) AS epoch, min(epoch_start_date_time) AS epoch_start_date_time,
    relay_name, count(DISTINCT (builder_pubkey, block_hash, timestamp_ms, value)) AS bid_total
FROM relay_traces bids
WHERE feed = 'mev_relay_bid_trace' AND NOT EXISTS (
    FROM {{current_ranges}} done
    WHERE done.meta_network_name = bids.meta_network_name
        AND table_name = 'fct_mev_bid_count_by_relay'
        AND epoch(bids.slot_start_date_time) BETWEEN start_position AND end_position)
GROUP BY ALL
