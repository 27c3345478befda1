SELECT tabela, column_name, count(*) AS n_rows, count(*) - count(stored_value) AS n_null,
       max(length(stored_value)) AS max_length, count(DISTINCT stored_value) AS n_distinct
FROM raw_values
GROUP BY ALL
