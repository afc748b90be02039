-- Reads and writes of storage that have both a key and a value.
SELECT * REPLACE (lower(address) AS address)
FROM state_accesses
WHERE feed IN ('canonical_execution_storage_reads', 'canonical_execution_storage_diffs')
    AND slot_key IS NOT NULL AND value IS NOT NULL
