WITH judged AS (
    SELECT ingestion_id, natural_id, source_system, v.column_name, count(*) AS n_copies,
           CASE WHEN clean(stored_value) IS NULL THEN 'missing'
                WHEN starts_with(v.column_name, 'data_') AND read_date(stored_value) IS NULL
                    THEN 'unreadable'
                WHEN starts_with(v.column_name, 'valor_') AND read_amount(stored_value) IS NULL
                    THEN 'unreadable'
                WHEN v.column_name IN ('tipo_transacao', 'status_pagamento') AND word IS NULL
                    THEN 'domain'
                WHEN v.column_name IN ('id_area_raw', 'id_fornecedor_raw', 'id_categoria_raw')
                    AND id IS NULL THEN 'orphan' END AS problem
    FROM raw_values v
    LEFT JOIN code_words w ON w.column_name = v.column_name AND fold(word) = fold(stored_value)
    LEFT JOIN (SELECT DISTINCT master, id FROM member_spans)
        ON 'id_' || master || '_raw' = v.column_name AND id = read_id(stored_value)
    WHERE tabela = 'transacoes_financeiras' AND v.column_name NOT IN ('moeda', 'descricao')
    GROUP BY ALL
)
SELECT ingestion_id, natural_id AS id_transacao_natural, source_system,
       string_agg(column_name || ':' || problem, ',' ORDER BY column_name) AS reasons, n_copies
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
