WITH newest AS (
    SELECT DISTINCT ON (tabela, d.natural_id) tabela, d.natural_id, reasons,
           payload[3] AS day, payload[4] AS amount
    FROM raw_deliveries d JOIN settlement_rejects USING (tabela, ingestion_id)
    ANTI JOIN trusted_settlements s ON s.kind || 's' = tabela AND s.natural_id = d.natural_id
    WHERE d.natural_id IS NOT NULL
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), unlinked AS (
    SELECT tabela, natural_id, read_date(day) AS data, read_amount(amount) AS valor
    FROM newest WHERE reasons IN ('id_transacao_raw:missing', 'id_transacao_raw:orphan')
), pairs AS (
    SELECT tabela, natural_id, id_transacao_natural, (u.data - f.data)::INT AS days_apart,
           count(*) OVER (PARTITION BY id_transacao_natural) AS n_claims
    FROM reconcile_settlements r JOIN fact_transactions f USING (id_transacao_natural)
    JOIN unlinked u ON outstanding = valor AND u.data - f.data BETWEEN 0 AND 90
        AND r.tipo_transacao = if(tabela = 'pagamentos', 'DESPESA', 'RECEITA')
    WHERE r.status_pagamento != 'Cancelado' AND outstanding != 0
)
SELECT tabela, natural_id, data, valor, count(days_apart) AS n_candidates,
       first(id_transacao_natural ORDER BY days_apart, id_transacao_natural) AS id_transacao_natural,
       min(days_apart) AS days_apart,
       CASE coalesce(sum(n_claims), 0) WHEN 0 THEN 'none' WHEN 1 THEN 'matched'
           ELSE 'ambiguous' END AS outcome
FROM unlinked LEFT JOIN pairs USING (tabela, natural_id)
GROUP BY tabela, natural_id, data, valor
