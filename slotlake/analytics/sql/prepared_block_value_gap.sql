WITH built AS (
    SELECT meta_network_name, slot, meta_client_name, event_date_time,
        max(execution_payload_value)::DECIMAL(38, 0) AS local_value
    FROM beacon_blocks
    WHERE feed = 'beacon_api_eth_v3_validator_block' AND execution_payload_value IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max(value) FROM relay_traces bids
        WHERE feed = 'mev_relay_bid_trace'
            AND bids.meta_network_name = built.meta_network_name AND bids.slot = built.slot
            AND timestamp_ms BETWEEN 1 AND epoch_us(event_date_time) // 1000
    ) AS best_bid_value
    FROM built
)
SELECT *, best_bid_value - local_value AS value_gap FROM compared
