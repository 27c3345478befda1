SELECT DISTINCT tabela, ingestion_id, if(raw_row_hash IS NULL, 'missing', 'mismatch') AS problem,
       raw_row_hash AS stored_hash,
       md5(CASE tabela
           WHEN 'areas' THEN payload[3] || payload[2]
           WHEN 'categorias_contabeis' THEN payload[2] || payload[4]
           ELSE array_to_string([coalesce(item, '\N') FOR item IN payload], '|')
       END) AS expected_hash
FROM raw_deliveries
WHERE stored_hash IS DISTINCT FROM expected_hash
