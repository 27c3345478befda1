SELECT codigo_iso, tipo_transacao, coalesce(partner.rating_credito, 'unrated') AS rating_then,
       coalesce(p.rating_credito, 'unrated') AS rating_now, count(*) AS n_transactions,
       count(DISTINCT id_parceiro_natural) AS n_partners, sum(valor_liquido) AS valor_liquido
FROM described_entries JOIN trusted_partners p USING (id_parceiro_natural)
WHERE is_current AND status_pagamento != 'Cancelado'
GROUP BY ALL
