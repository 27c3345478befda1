SELECT d.* EXCLUDE (source_system), count(id_transacao_natural) AS n_transactions,
       count(DISTINCT id_parceiro_natural) AS n_partners
FROM dim_calendar d LEFT JOIN live_entries USING (data)
GROUP BY ALL
