WITH RECURSIVE identifiers AS (
    SELECT DISTINCT id_parceiro_natural::BIGINT AS id,
           unnest(['e' || contato_email, 't' || contato_telefone,
                   if(length(documento) IN (11, 14) AND trim(documento, documento[1]) != '',
                      'd' || documento, NULL)]) AS identifier
    FROM trusted_partners
), links AS (
    SELECT DISTINCT a.id AS here, b.id AS there
    FROM identifiers a JOIN identifiers b USING (identifier)
), reach(origin, id) AS (
    -- Only a partner without a lower neighbour can be the lowest of its group.
    SELECT id, id FROM identifiers WHERE id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT origin, there FROM reach JOIN links ON here = id
)
SELECT id::VARCHAR AS id_parceiro_natural, min(origin)::VARCHAR AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY id
