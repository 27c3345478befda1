SELECT data_transacao AS data,
       * EXCLUDE (data_transacao, data_competencia, status_contabil, descricao_limpa, source_system)
         REPLACE (coalesce(codigo_iso, 'XXX') AS codigo_iso)
FROM trusted_transactions
WHERE data_transacao IN (SELECT data FROM calendar_days)
