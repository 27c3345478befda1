SELECT id_parceiro_natural, count(kind) AS n_settlements,
       round(avg(data - data_transacao))::INT AS prazo_medio
FROM (SELECT DISTINCT id_parceiro_natural FROM trusted_partners)
LEFT JOIN cash_movements USING (id_parceiro_natural)
GROUP BY ALL
