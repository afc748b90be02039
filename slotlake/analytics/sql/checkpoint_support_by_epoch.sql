WITH duties AS (
    SELECT DISTINCT meta_network_name, epoch, slot, unnest(validators) AS validator
    FROM beacon_committees WHERE feed = 'canonical_beacon_committee'
), votes AS (
    SELECT meta_network_name, target_epoch AS epoch, slot, unnest(validators) AS validator,
        target_root
    FROM included_attestations
), cast_votes AS (
    FROM duties LEFT JOIN votes USING (meta_network_name, epoch, slot, validator)
    WHERE validator IS NOT NULL
), totals AS (
    SELECT meta_network_name, epoch, count(DISTINCT validator) AS validators_due,
        count(DISTINCT validator) FILTER (target_root IS NOT NULL) AS validators_voted
    FROM cast_votes GROUP BY ALL
), leaders AS (
    SELECT meta_network_name, epoch, target_root, count(DISTINCT validator) AS backers
    FROM cast_votes WHERE target_root IS NOT NULL
    GROUP BY meta_network_name, epoch, target_root
    QUALIFY row_number() OVER (
        PARTITION BY meta_network_name, epoch ORDER BY backers DESC, target_root) = 1
)
SELECT totals.*, target_root, coalesce(backers, 0) AS target_votes,
    target_votes / validators_due AS support, 3 * target_votes >= 2 * validators_due AS supermajority
FROM totals LEFT JOIN leaders USING (meta_network_name, epoch)
