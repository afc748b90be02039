WITH stored (meta_network_name, table_name, slot) AS (
    SELECT meta_network_name, 'dim_node', NULL::BIGINT
    FROM {{dim_node}} UNION ALL
    SELECT meta_network_name, 'fct_address_access_chunked_10000', NULL::BIGINT
    FROM {{fct_address_access_chunked_10000}} UNION ALL
    SELECT meta_network_name, 'fct_address_access_total', NULL::BIGINT
    FROM {{fct_address_access_total}} UNION ALL
    SELECT meta_network_name, 'fct_address_storage_slot_chunked_10000', NULL::BIGINT
    FROM {{fct_address_storage_slot_chunked_10000}} UNION ALL
    SELECT meta_network_name, 'fct_address_storage_slot_expired_top_100_by_contract', NULL::BIGINT
    FROM {{fct_address_storage_slot_expired_top_100_by_contract}} UNION ALL
    SELECT meta_network_name, 'fct_address_storage_slot_top_100_by_contract', NULL::BIGINT
    FROM {{fct_address_storage_slot_top_100_by_contract}} UNION ALL
    SELECT meta_network_name, 'fct_address_storage_slot_total', NULL::BIGINT
    FROM {{fct_address_storage_slot_total}} UNION ALL
    SELECT meta_network_name, 'fct_attestation_correctness_by_validator_canonical', slot
    FROM {{fct_attestation_correctness_by_validator_canonical}} UNION ALL
    SELECT meta_network_name, 'fct_attestation_correctness_by_validator_head', slot
    FROM {{fct_attestation_correctness_by_validator_head}} UNION ALL
    SELECT meta_network_name, 'fct_attestation_correctness_canonical', slot
    FROM {{fct_attestation_correctness_canonical}} UNION ALL
    SELECT meta_network_name, 'fct_attestation_correctness_head', slot
    FROM {{fct_attestation_correctness_head}} UNION ALL
    SELECT meta_network_name, 'fct_attestation_first_seen_chunked_50ms', slot
    FROM {{fct_attestation_first_seen_chunked_50ms}} UNION ALL
    SELECT meta_network_name, 'fct_block', slot
    FROM {{fct_block}} UNION ALL
    SELECT meta_network_name, 'fct_block_blob_count', slot
    FROM {{fct_block_blob_count}} UNION ALL
    SELECT meta_network_name, 'fct_block_blob_count_head', slot
    FROM {{fct_block_blob_count_head}} UNION ALL
    SELECT meta_network_name, 'fct_block_blob_first_seen_by_node', slot
    FROM {{fct_block_blob_first_seen_by_node}} UNION ALL
    SELECT meta_network_name, 'fct_block_first_seen_by_node', slot
    FROM {{fct_block_first_seen_by_node}} UNION ALL
    SELECT meta_network_name, 'fct_block_head', slot
    FROM {{fct_block_head}} UNION ALL
    SELECT meta_network_name, 'fct_block_mev', slot
    FROM {{fct_block_mev}} UNION ALL
    SELECT meta_network_name, 'fct_block_mev_head', slot
    FROM {{fct_block_mev_head}} UNION ALL
    SELECT meta_network_name, 'fct_block_proposer', slot
    FROM {{fct_block_proposer}} UNION ALL
    SELECT meta_network_name, 'fct_block_proposer_entity', slot
    FROM {{fct_block_proposer_entity}} UNION ALL
    SELECT meta_network_name, 'fct_block_proposer_head', slot
    FROM {{fct_block_proposer_head}} UNION ALL
    SELECT meta_network_name, 'fct_mev_bid_count_by_builder', slot
    FROM {{fct_mev_bid_count_by_builder}} UNION ALL
    SELECT meta_network_name, 'fct_mev_bid_count_by_relay', slot
    FROM {{fct_mev_bid_count_by_relay}} UNION ALL
    SELECT meta_network_name, 'fct_mev_bid_highest_value_by_builder_chunked_50ms', slot
    FROM {{fct_mev_bid_highest_value_by_builder_chunked_50ms}} UNION ALL
    SELECT meta_network_name, 'fct_node_active_last_24h', NULL::BIGINT
    FROM {{fct_node_active_last_24h}} UNION ALL
    SELECT meta_network_name, 'fct_prepared_block', slot
    FROM {{fct_prepared_block}} UNION ALL
    SELECT meta_network_name, 'int_address_first_access', NULL::BIGINT
    FROM {{int_address_first_access}} UNION ALL
    SELECT meta_network_name, 'int_address_last_access', NULL::BIGINT
    FROM {{int_address_last_access}} UNION ALL
    SELECT meta_network_name, 'int_address_storage_slot_first_access', NULL::BIGINT
    FROM {{int_address_storage_slot_first_access}} UNION ALL
    SELECT meta_network_name, 'int_address_storage_slot_last_access', NULL::BIGINT
    FROM {{int_address_storage_slot_last_access}} UNION ALL
    SELECT meta_network_name, 'int_attestation_attested_canonical', slot
    FROM {{int_attestation_attested_canonical}} UNION ALL
    SELECT meta_network_name, 'int_attestation_attested_head', slot
    FROM {{int_attestation_attested_head}} UNION ALL
    SELECT meta_network_name, 'int_attestation_first_seen', slot
    FROM {{int_attestation_first_seen}} UNION ALL
    SELECT meta_network_name, 'int_beacon_committee_head', slot
    FROM {{int_beacon_committee_head}} UNION ALL
    SELECT meta_network_name, 'int_block_blob_count_canonical', slot
    FROM {{int_block_blob_count_canonical}} UNION ALL
    SELECT meta_network_name, 'int_block_canonical', slot
    FROM {{int_block_canonical}} UNION ALL
    SELECT meta_network_name, 'int_block_mev_canonical', slot
    FROM {{int_block_mev_canonical}} UNION ALL
    SELECT meta_network_name, 'int_block_proposer_canonical', slot
    FROM {{int_block_proposer_canonical}}
)
SELECT meta_network_name, table_name, count(*) AS row_count, min(slot) AS min_slot,
    max(slot) AS max_slot
FROM stored
GROUP BY ALL
