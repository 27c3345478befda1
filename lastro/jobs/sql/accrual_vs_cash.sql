WITH accrued AS (
    SELECT date_trunc('month', data_competencia)::DATE AS month_start,
           coalesce(codigo_iso, 'XXX') AS currency,
           sum(valor_liquido) FILTER (tipo_transacao = 'RECEITA') AS earned,
           sum(valor_liquido) FILTER (tipo_transacao = 'DESPESA') AS spent
    FROM trusted_transactions WHERE status_pagamento != 'Cancelado' GROUP BY ALL
), cash AS (
    SELECT date_trunc('month', data)::DATE AS month_start,
           coalesce(entry.codigo_iso, 'XXX') AS currency,
           sum(valor) FILTER (kind = 'recebimento') AS received,
           sum(valor) FILTER (kind = 'pagamento') AS paid
    FROM trusted_settlements WHERE entry.status_pagamento != 'Cancelado' GROUP BY ALL
)
SELECT month_start, currency AS codigo_iso, coalesce(earned, 0) AS receita,
       coalesce(spent, 0) AS despesa, coalesce(received, 0) AS entradas,
       coalesce(paid, 0) AS saidas, (receita - despesa) - (entradas - saidas) AS difference
FROM accrued FULL JOIN cash USING (month_start, currency)
