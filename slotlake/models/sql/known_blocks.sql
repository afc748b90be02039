-- The blocks that a finalized vote can be matched with.
SELECT * FROM {{fct_block_proposer}} outcomes
WHERE status = 'canonical' OR (status = 'orphaned' AND slot IN (
    SELECT slot FROM proposer_duties
    WHERE feed = 'canonical_beacon_proposer_duty'
        AND meta_network_name = outcomes.meta_network_name))
