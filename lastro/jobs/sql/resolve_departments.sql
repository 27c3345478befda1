WITH matched AS (
    SELECT ingestion_id, named,
           (SELECT list(DISTINCT id_area_natural) FROM trusted_areas
            WHERE fold(codigo_area) = named) AS by_code,
           (SELECT list(DISTINCT id_area_natural) FROM trusted_areas
            WHERE fold(nome_area) = named) AS by_name
    FROM (SELECT DISTINCT ingestion_id, fold(departamento) AS named FROM funcionarios)
)
SELECT ingestion_id, named AS departamento,
       CASE WHEN named IS NULL THEN 'missing'
            WHEN len(ids) = 0 THEN 'unknown'
            WHEN len(ids) > 1 THEN 'ambiguous'
            WHEN by_code IS NOT NULL THEN 'by_code'
            ELSE 'by_name' END AS outcome,
       len(ids) AS n_candidates, if(len(ids) = 1, ids[1], NULL) AS id_area_natural
FROM (SELECT *, coalesce(by_code, by_name, []) AS ids FROM matched)
