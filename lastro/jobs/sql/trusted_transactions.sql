WITH bookkeeping AS (
    SELECT DISTINCT ON (id_transacao_raw) * FROM transacoes_complemento
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
)
SELECT id_transacao_natural,
       a.id AS id_area_natural, a.inicio AS area_inicio,
       p.id AS id_parceiro_natural, p.inicio AS parceiro_inicio,
       c.id AS id_categoria_natural, c.inicio AS categoria_inicio,
       coalesce(e.id, '-1') AS id_funcionario_natural, e.inicio AS funcionario_inicio,
       codigo_iso, day AS data_transacao, read_date(data_competencia) AS data_competencia,
       read_amount(valor_bruto) AS valor_bruto, read_amount(valor_liquido) AS valor_liquido,
       taxa_cambio, fold(tipo_transacao) AS tipo_transacao,
       fold(forma_pagamento) AS forma_pagamento,
       CASE fold(status_pagamento) WHEN 'PAGO' THEN 'Pago' WHEN 'PENDENTE' THEN 'Pendente'
           ELSE 'Cancelado' END AS status_pagamento,
       CASE fold(status_contabil) WHEN 'APURADO' THEN 'Apurado' WHEN 'FECHADO' THEN 'Fechado'
           ELSE 'Lançado' END AS status_contabil,
       clean(numero_documento) AS numero_documento, descricao_limpa, t.source_system
FROM final_deliveries t
JOIN clean_descriptions USING (ingestion_id)
JOIN member_spans a ON a.master = 'area' AND a.id = read_id(id_area_raw)
    AND day BETWEEN a.first_day AND a.last_day
JOIN member_spans p ON p.master = 'fornecedor' AND p.id = read_id(id_fornecedor_raw)
    AND day BETWEEN p.first_day AND p.last_day
JOIN member_spans c ON c.master = 'categoria' AND c.id = read_id(id_categoria_raw)
    AND day BETWEEN c.first_day AND c.last_day
LEFT JOIN trusted_currencies ON codigo_iso = fold(moeda)
LEFT JOIN bookkeeping b ON b.id_transacao_raw::VARCHAR = id_transacao_natural
LEFT JOIN member_spans e ON e.master = 'funcionario' AND e.id = id_funcionario_raw::VARCHAR
    AND day BETWEEN e.first_day AND e.last_day
