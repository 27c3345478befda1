WITH named AS (
    SELECT tabela, column_name, read_id(stored_value) AS id, ingestion_id, ingestion_ts
    FROM raw_values WHERE starts_with(column_name, 'id_')
    UNION ALL
    SELECT 'transacoes_complemento', unnest(['id_transacao_raw', 'id_funcionario_raw']),
           unnest([id_transacao_raw, id_funcionario_raw])::VARCHAR, ingestion_id, utc(ingestion_ts)
    FROM transacoes_complemento
    UNION ALL
    SELECT 'parceiros_complemento', 'id_fornecedor_raw', id_fornecedor_raw::VARCHAR,
           ingestion_id, utc(ingestion_ts)
    FROM parceiros_complemento
    UNION ALL
    SELECT 'funcionarios_complemento', 'id_funcionario_raw', id_funcionario_raw::VARCHAR,
           ingestion_id, utc(ingestion_ts)
    FROM funcionarios_complemento
)
SELECT n.tabela, column_name, id AS orphan_id,
       count(DISTINCT n.ingestion_id) AS n_deliveries, min(n.ingestion_ts) AS first_load
FROM named n
ANTI JOIN raw_deliveries parent ON parent.names[1] = column_name AND parent.natural_id = id
WHERE id IS NOT NULL
GROUP BY ALL
