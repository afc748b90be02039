WITH one_row (name, expected, actual) AS (
    SELECT 'negative_delays', '0', count(*)::VARCHAR
    FROM attestation_sightings WHERE propagation_slot_start_diff < 0
    UNION ALL
    SELECT 'empty_roots', '0', count(*)::VARCHAR FROM block_sightings WHERE block_root = ''
    UNION ALL
    SELECT 'least_inclusion', '1', min(block_slot - slot)::VARCHAR FROM included_attestations
)
SELECT *, if(actual = expected, 'passed', 'pending') AS status FROM one_row
UNION ALL
SELECT 'rows_per_feed', '0', if(count(DISTINCT feed) = 1, count(*)::VARCHAR, NULL),
    if(count(DISTINCT feed) > 1, 'failed', 'pending')
FROM block_sightings
UNION ALL
VALUES
    ('no_row', '0', NULL, 'pending'),
    ('no_table', '0', NULL, 'pending'),
    ('wrong_column', '0', NULL, 'failed'),
    ('bad_query', '0', NULL, 'failed')
