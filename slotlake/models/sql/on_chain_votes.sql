-- One row per voter of each on-chain aggregate.
SELECT *, unnest(validators) AS attesting_validator_index, block_slot - slot AS inclusion_distance
FROM included_attestations
