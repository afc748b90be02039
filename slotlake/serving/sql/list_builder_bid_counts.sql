WITH placed AS (
    SELECT meta_network_name, slot, slot_start_date_time, builder_pubkey, bid_total,
        row_number() OVER (ORDER BY bid_total DESC, meta_network_name, slot, builder_pubkey) - 1
            AS place
    FROM {{fct_mev_bid_count_by_builder}}
    WHERE epoch(slot_start_date_time) BETWEEN 1708041583 AND 1753833607
        AND bid_total >= 2 AND bid_total <> 7 AND meta_network_name IN ('mainnet', 'shadow-2')
)
SELECT place // 100 + 1 AS page, place % 100 + 1 AS page_row, * EXCLUDE (place)
FROM placed
WHERE place < 300
