WITH coded AS (
    SELECT tabela, ingestion_id, column_name, stored_value
    FROM raw_values
    WHERE column_name IN (SELECT column_name FROM code_words)
    UNION
    SELECT 'transacoes_complemento', ingestion_id, 'status_contabil', status_contabil
    FROM transacoes_complemento
)
SELECT c.*, word AS standard_value
FROM coded c
LEFT JOIN code_words w ON w.column_name = c.column_name AND fold(word) = fold(stored_value)
WHERE stored_value IS NOT NULL AND stored_value IS DISTINCT FROM word
