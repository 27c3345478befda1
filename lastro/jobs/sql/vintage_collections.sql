SELECT date_trunc('month', data)::DATE AS cohort_month, l.codigo_iso,
       date_diff('month', data, month_end)::INT AS months_after, count(*) AS n_receivables,
       sum(valor_liquido) AS billed, sum(valor_liquido - outstanding) AS collected,
       collected / billed AS collected_share
FROM live_entries l JOIN entries_at_month_ends USING (id_transacao_natural)
WHERE l.tipo_transacao = 'RECEITA'
GROUP BY 1, 2, 3
