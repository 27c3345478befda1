WITH observed AS (
    SELECT id_parceiro_natural,
           valor_liquido > (SELECT coalesce(sum(valor_recebido), 0) FROM fact_receipts r
                            WHERE r.id_transacao_natural = l.id_transacao_natural
                              AND r.data <= l.data + 90) AS bad
    FROM live_entries l
    WHERE revenue > 0 AND data > DATE '2024-12-31' AND data + 90 <= DATE '2025-12-31'
)
SELECT id_parceiro_natural, count(*) AS n_observed, count(*) FILTER (bad) AS n_bad,
       bool_or(bad)::INT AS label
FROM observed
GROUP BY ALL
