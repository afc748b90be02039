-- Each block with its parent, if that is known and has a lower slot.
WITH blocks AS (
    SELECT meta_network_name, block_root, min(slot) AS slot, min(parent_root) AS parent_root,
        bool_or(feed = 'canonical_beacon_block') AS finalized
    FROM beacon_blocks
    WHERE feed IN ('beacon_api_eth_v2_beacon_block', 'canonical_beacon_block') AND block_root <> ''
    GROUP BY ALL
)
SELECT child.*, parent.block_root AS parent
FROM blocks child
LEFT JOIN blocks parent
    ON parent.meta_network_name = child.meta_network_name
    AND parent.block_root = child.parent_root AND parent.slot < child.slot
