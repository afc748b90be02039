WITH offers AS (
    SELECT meta_network_name, slot, builder_pubkey, block_hash,
        make_timestamptz(nullif(min(timestamp_ms), 0) * 1000) AS earliest_bid_date_time,
        max(value) AS value
    FROM relay_traces
    WHERE feed = 'mev_relay_bid_trace'
    GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY value DESC, meta_network_name, slot, builder_pubkey, block_hash) AS page_row, *
FROM offers
WHERE slot >= 0 AND meta_network_name <> 'devnet-7'
    AND epoch_us(earliest_bid_date_time) > 1708041571250000
    AND epoch_us(earliest_bid_date_time) <= 1753833595500000
QUALIFY page_row <= 10000
