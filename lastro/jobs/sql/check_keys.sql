WITH keyed AS (
    SELECT tabela, ingestion_id, ingestion_ts >= TIMESTAMP '2025-01-01 12:00:00' AS in_batch,
           if(tabela = 'fornecedores_clientes', natural_id || '|' || ingestion_ts::DATE, natural_id)
               AS key_text
    FROM raw_deliveries
    WHERE tabela NOT IN ('funcionarios', 'areas', 'categorias_contabeis')
    UNION ALL
    SELECT 'moedas', ingestion_id, utc(ingestion_ts) >= TIMESTAMP '2025-01-01 12:00:00',
           fold(codigo_iso)
    FROM moedas
), counted AS (
    SELECT *, count_if(in_batch) OVER same AS n_batch, count_if(NOT in_batch) OVER same AS n_stored
    FROM keyed
    WINDOW same AS (PARTITION BY tabela, key_text)
    QUALIFY in_batch
)
SELECT tabela, ingestion_id, 'null_key' AS rule, key_text FROM counted WHERE key_text IS NULL
UNION
SELECT tabela, ingestion_id, 'repeated_in_batch', key_text
FROM counted WHERE key_text IS NOT NULL AND n_batch > 1
UNION
SELECT tabela, ingestion_id, 'already_stored', key_text
FROM counted WHERE key_text IS NOT NULL AND n_stored > 0
