SELECT tabela, ingestion_id, 'ingestion_id' AS column_name, 'bad_uuid' AS rule,
       ingestion_id AS stored_value
FROM (SELECT tabela, ingestion_id FROM raw_deliveries
      UNION SELECT 'moedas', ingestion_id FROM moedas)
WHERE NOT regexp_full_match(ingestion_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
UNION
SELECT 'moedas', ingestion_id, 'codigo_iso', 'too_long', codigo_iso
FROM moedas WHERE length(rtrim(codigo_iso, ' ')) > 3
UNION
SELECT tabela, ingestion_id, column_name, 'too_long', stored_value
FROM raw_values WHERE column_name = 'moeda' AND length(rtrim(stored_value, ' ')) > 3
UNION
SELECT tabela, ingestion_id, column_name, 'overflow', stored_value
FROM raw_values
WHERE (starts_with(column_name, 'valor_') OR column_name = 'salario')
  AND is_amount(stored_value) AND read_amount(stored_value) IS NULL
