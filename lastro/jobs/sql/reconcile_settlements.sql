WITH summed AS (
    SELECT f.id_transacao_natural, id_parceiro_natural, tipo_transacao, codigo_iso,
           status_pagamento, valor_liquido, count(valor) AS n_settlements,
           coalesce(sum(valor), 0) AS settled, valor_liquido - settled AS outstanding,
           max(s.data) AS last_settlement
    FROM fact_transactions f
    LEFT JOIN (FROM fact_settlements WHERE settles_entry) s USING (id_transacao_natural)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *,
       CASE WHEN outstanding = 0 THEN 'settled'
            WHEN settled = 0 THEN 'open'
            WHEN sign(outstanding) = sign(valor_liquido) THEN 'partial'
            ELSE 'overpaid' END AS situation,
       CASE status_pagamento
           WHEN 'Pago' THEN situation IN ('open', 'partial')
           WHEN 'Pendente' THEN situation IN ('settled', 'overpaid')
           ELSE settled != 0 END AS status_conflict
FROM summed
