-- The blocks that the orphan risk model scores, with their labels.
WITH finalized AS (
    SELECT * FROM beacon_blocks WHERE feed = 'canonical_beacon_block'
), blocks AS (
    SELECT meta_network_name, slot, block_root, min(slot_start_date_time) AS slot_start_date_time,
        min(propagation_slot_start_diff) AS first_seen_ms
    FROM block_sightings WHERE block_root <> '' GROUP BY ALL
), labelled AS (
    SELECT *, (
        SELECT NOT bool_or(f.slot = blocks.slot AND f.block_root = blocks.block_root)
        FROM finalized f
        WHERE f.meta_network_name = blocks.meta_network_name AND f.slot >= blocks.slot
    ) AS orphaned
    FROM blocks
)
SELECT meta_network_name, slot, block_root, first_seen_ms, orphaned, CASE
    WHEN orphaned IS NULL THEN 'unsettled'
    WHEN slot_start_date_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'train'
    ELSE 'test'
END AS split
FROM labelled
