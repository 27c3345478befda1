SELECT DISTINCT tabela, ingestion_id, natural_id, digits(stored_value) AS documento,
       CASE coalesce(length(documento), 0)
           WHEN 0 THEN 'missing' WHEN 11 THEN 'CPF' WHEN 14 THEN 'CNPJ' ELSE 'other'
       END AS kind
FROM raw_values
WHERE column_name IN ('cnpj_cpf', 'cpf')
