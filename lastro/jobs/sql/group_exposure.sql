WITH per_partner AS (
    SELECT r.id_parceiro_natural, r.codigo_iso,
           sum(if(r.tipo_transacao = 'RECEITA', outstanding, 0)) AS owes,
           sum(if(r.tipo_transacao = 'RECEITA' AND DATE '2025-12-31' - data > 90, outstanding, 0))
               AS overdue,
           sum(if(r.tipo_transacao = 'DESPESA', outstanding, 0)) AS is_owed
    FROM reconcile_settlements r JOIN live_entries USING (id_transacao_natural)
    WHERE r.valor_liquido > 0 AND outstanding > 0
    GROUP BY ALL
)
SELECT group_id, codigo_iso, count(*) AS n_partners, sum(owes) AS receivable,
       sum(overdue) AS overdue_90, sum(is_owed) AS payable, sum(owes - is_owed) AS net_exposure,
       max(owes) AS largest_receivable
FROM per_partner JOIN partner_identity_groups USING (id_parceiro_natural)
GROUP BY ALL
