WITH priced AS (
    SELECT e.*, liquido_brl,
           try_cast(round(greatest(outstanding, 0) * rate_used, 2) AS DECIMAL(18,2)) AS open_brl
    FROM entries_at_month_ends e JOIN convert_currency USING (id_transacao_natural)
    WHERE tipo_transacao = 'RECEITA'
)
SELECT month_end AS cutoff, id_parceiro_natural, count(*) AS n_receivables,
       coalesce(sum(liquido_brl), 0) AS volume_brl, min(age)::INT AS recency_days,
       sum(term_days) / sum(n_settlements) AS avg_term_days,
       count(*) FILTER (outstanding <= 0) / count(*) AS settled_share,
       coalesce(sum(open_brl) FILTER (age <= 30), 0) AS open_0_30,
       coalesce(sum(open_brl) FILTER (age BETWEEN 31 AND 60), 0) AS open_31_60,
       coalesce(sum(open_brl) FILTER (age BETWEEN 61 AND 90), 0) AS open_61_90,
       coalesce(sum(open_brl) FILTER (age > 90), 0) AS open_over_90,
       setor_atuacao, rating_credito
FROM priced JOIN trusted_partners USING (id_parceiro_natural)
WHERE tipo_fornecedor = 'CLIENTE' AND vigencia_inicio <= month_end
  AND coalesce(vigencia_fim > month_end, true)
GROUP BY ALL
