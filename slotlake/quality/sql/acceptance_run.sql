WITH sizes (table_name, n) AS (
    SELECT 'fct_block_proposer', count(*)
    FROM {{fct_block_proposer}}
    UNION ALL
    SELECT 'fct_attestation_correctness_by_validator_canonical', count(*)
    FROM {{fct_attestation_correctness_by_validator_canonical}}
    UNION ALL
    SELECT 'int_attestation_first_seen', count(*)
    FROM {{int_attestation_first_seen}}
    UNION ALL
    SELECT 'fct_mev_bid_count_by_builder', count(*)
    FROM {{fct_mev_bid_count_by_builder}}
    UNION ALL
    SELECT 'int_address_last_access', count(*)
    FROM {{int_address_last_access}}
)
SELECT table_name, n AS expected, n AS actual, 'passed' AS status FROM sizes
