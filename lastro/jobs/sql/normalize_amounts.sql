SELECT DISTINCT tabela, ingestion_id, column_name, stored_value,
       read_amount(stored_value) AS amount,
       CASE WHEN clean(stored_value) IS NULL THEN 'missing'
            WHEN NOT is_amount(stored_value) THEN 'unreadable'
            WHEN amount IS NULL THEN 'overflow'
            ELSE 'ok' END AS status
FROM raw_values
WHERE starts_with(column_name, 'valor_')
