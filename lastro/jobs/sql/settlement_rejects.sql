WITH judged AS (
    SELECT tabela, ingestion_id, natural_id, column_name, count(*) AS n_copies,
           CASE WHEN clean(stored_value) IS NULL THEN 'missing'
                WHEN starts_with(column_name, 'data_') AND read_date(stored_value) IS NULL
                    THEN 'unreadable'
                WHEN starts_with(column_name, 'valor_') AND read_amount(stored_value) IS NULL
                    THEN 'unreadable'
                WHEN column_name = 'id_transacao_raw' AND accepted IS NULL
                    THEN if(delivered IS NULL, 'orphan', 'parent_rejected') END AS problem
    FROM raw_values
    LEFT JOIN (SELECT id_transacao_natural AS accepted FROM final_deliveries)
        ON accepted = stored_value
    LEFT JOIN (SELECT DISTINCT read_id(id_transacao_raw) AS delivered FROM transacoes_financeiras)
        ON delivered = stored_value
    WHERE tabela IN ('pagamentos', 'recebimentos') AND column_name != 'comprovante'
    GROUP BY ALL
)
SELECT tabela, ingestion_id, natural_id,
       string_agg(column_name || ':' || problem, ',' ORDER BY column_name) AS reasons, n_copies
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
