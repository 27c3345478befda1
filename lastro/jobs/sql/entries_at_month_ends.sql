-- Every positive entry at every month end since its date, with its settlements up to then.
WITH pairs AS (
    SELECT f.*, d.data AS month_end
    FROM fact_transactions f JOIN calendar_days d ON d.data >= f.data
    WHERE d.data = last_day(d.data) AND valor_liquido > 0
)
SELECT p.id_transacao_natural, id_parceiro_natural, id_area_natural, codigo_iso, tipo_transacao,
       status_pagamento, month_end, month_end - p.data AS age,
       max(valor_liquido) - coalesce(sum(valor), 0) AS outstanding,
       count(valor) AS n_settlements, sum(s.data - p.data) AS term_days
FROM pairs p
LEFT JOIN (FROM fact_settlements WHERE settles_entry) s
    ON s.id_transacao_natural = p.id_transacao_natural AND s.data <= month_end
GROUP BY ALL
