SELECT DISTINCT tabela, ingestion_id, column_name, stored_value,
       read_date(stored_value) AS parsed_date,
       CASE WHEN clean(stored_value) IS NULL THEN 'missing'
            WHEN parsed_date IS NULL THEN 'unreadable'
            WHEN contains(stored_value, '-') THEN 'iso'
            ELSE 'day_first' END AS status
FROM raw_values
WHERE starts_with(column_name, 'data_')
