-- Sightings of one known validator's vote.
SELECT * FROM attestation_sightings
WHERE aggregation_bits = '' AND attesting_validator_index IS NOT NULL
