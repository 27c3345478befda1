SELECT month_end, tipo_transacao, id_area_natural, codigo_iso,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            ELSE '0-30' END AS bucket,
       count(*) AS n_open, sum(e.outstanding) AS outstanding
FROM entries_at_month_ends e
WHERE status_pagamento != 'Cancelado' AND e.outstanding > 0
GROUP BY ALL
