WITH blocks AS (
    SELECT meta_network_name, slot, execution_payload_block_hash AS block_hash,
        (min(slot_start_date_time) AT TIME ZONE 'UTC')::DATE AS day
    FROM beacon_blocks WHERE feed = 'canonical_beacon_block' GROUP BY ALL
), payloads AS (
    SELECT meta_network_name, block_hash,
        min(builder_pubkey) FILTER (feed = 'mev_relay_proposer_payload_delivered') AS builder,
        max(value) FILTER (feed = 'mev_relay_bid_trace') AS value
    FROM relay_traces GROUP BY ALL
)
SELECT meta_network_name, day, builder AS builder_pubkey, count(*) AS blocks_won,
    sum(coalesce(value, 0))::DECIMAL(38, 0) AS total_value,
    count(*) / sum(count(*)) OVER (PARTITION BY meta_network_name, day) AS block_share
FROM blocks LEFT JOIN payloads USING (meta_network_name, block_hash)
GROUP BY meta_network_name, day, builder
QUALIFY builder IS NOT NULL
