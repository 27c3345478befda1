WITH aged AS (
    SELECT *, CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
                   ELSE '0-30' END AS bucket
    FROM entries_at_month_ends
    WHERE tipo_transacao = 'RECEITA' AND status_pagamento != 'Cancelado'
), rates AS (
    SELECT c.codigo_iso, c.bucket, count(*) AS n_cases,
           sum(least(greatest(later.outstanding, 0), c.outstanding)) / sum(c.outstanding) AS loss_rate
    FROM aged c
    JOIN aged later ON later.id_transacao_natural = c.id_transacao_natural
                   AND later.month_end = last_day(c.month_end + INTERVAL 1 YEAR)
    WHERE c.outstanding > 0
    GROUP BY ALL
)
SELECT id_parceiro_natural, codigo_iso, bucket, count(*) AS n_open, sum(a.outstanding) AS outstanding,
       coalesce(max(n_cases), 0) AS n_cases, max(r.loss_rate) AS loss_rate,
       sum(a.outstanding) * max(r.loss_rate) AS provision
FROM aged a LEFT JOIN rates r USING (codigo_iso, bucket)
WHERE month_end = '2025-12-31' AND a.outstanding > 0
GROUP BY ALL
