-- What each sentry's name says about who runs it.
WITH names AS (
    SELECT meta_client_name FROM block_sightings
    UNION SELECT meta_client_name FROM blob_sidecars
    UNION SELECT meta_client_name FROM attestation_sightings
), classified AS (
    SELECT meta_client_name, string_split(meta_client_name, '/') AS pieces, CASE
        WHEN meta_client_name LIKE 'pub-%' THEN 'individual'
        WHEN meta_client_name LIKE 'corp-%' THEN 'corporate'
        WHEN meta_client_name LIKE 'homeops%' THEN 'internal'
        ELSE 'unclassified'
    END AS classification, classification IN ('individual', 'corporate') AS contributed
    FROM names
)
SELECT if(contributed, coalesce(pieces[2], ''), 'homeops') AS username,
    coalesce(if(contributed, pieces[3], pieces[-1]), '') AS node_id,
    classification, meta_client_name
FROM classified
