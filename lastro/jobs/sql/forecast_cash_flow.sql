WITH owed AS (
    SELECT id_transacao_natural, id_area_natural, r.codigo_iso, r.tipo_transacao, outstanding,
           concat(r.tipo_transacao, '/' || partner.rating_credito) AS kind, outstanding > 0 AS is_open,
           if(is_open, DATE '2025-12-31' - data, greatest(last_settlement - data, 0)) AS duration
    FROM reconcile_settlements r JOIN described_entries USING (id_transacao_natural)
    WHERE r.status_pagamento != 'Cancelado' AND r.valor_liquido > 0
), factors AS (
    SELECT kind, d, 1 - count_if(NOT is_open AND duration = d) / count_if(duration >= d) AS factor
    FROM (SELECT DISTINCT kind, duration AS d FROM owed WHERE NOT is_open) JOIN owed USING (kind)
    GROUP BY ALL
), survival AS (
    SELECT id_transacao_natural, id_area_natural, codigo_iso, tipo_transacao, outstanding, week,
           coalesce(product(factor), 1) AS s
    FROM owed o CROSS JOIN range(14) weeks(week)
    LEFT JOIN factors f ON f.kind = o.kind AND d <= duration + 7 * week
    WHERE is_open
    GROUP BY ALL
), yields AS (
    SELECT *, outstanding::DOUBLE * (lag(s) OVER own - s) / first(s) OVER own AS cash
    FROM survival
    WINDOW own AS (PARTITION BY id_transacao_natural ORDER BY week)
), weekly AS (
    SELECT id_area_natural, codigo_iso, week::INT AS week,
           sum(if(tipo_transacao = 'RECEITA', cash, 0)) AS expected_in,
           sum(if(tipo_transacao = 'DESPESA', cash, 0)) AS expected_out
    FROM yields WHERE week > 0 GROUP BY ALL
)
SELECT weekly.*, coalesce(saldo_final, 0)::DOUBLE + sum(expected_in - expected_out)
           OVER (PARTITION BY id_area_natural, codigo_iso ORDER BY week) AS projected_balance
FROM weekly
LEFT JOIN (FROM fact_daily_balances WHERE data = '2025-12-31') USING (id_area_natural, codigo_iso)
