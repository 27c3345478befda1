WITH summed AS (
    SELECT year(data)::INT AS ano, tipo_transacao, codigo_iso, id_parceiro_natural,
           count(*) AS n_transactions, sum(valor_liquido) AS valor_liquido
    FROM live_entries GROUP BY ALL
)
SELECT ano, tipo_transacao, codigo_iso,
       (row_number() OVER (peers ORDER BY valor_liquido DESC, id_parceiro_natural))::INT AS position,
       id_parceiro_natural, nome_fornecedor AS nome_parceiro, n_transactions, valor_liquido,
       valor_liquido / nullif(sum(valor_liquido) OVER peers, 0) AS share
FROM summed JOIN trusted_partners USING (id_parceiro_natural)
WHERE is_current
WINDOW peers AS (PARTITION BY ano, tipo_transacao, codigo_iso)
QUALIFY position <= 10
