SELECT *
FROM (SELECT 'data_transacao' AS date_column, id_transacao_natural AS natural_id,
             data_transacao AS data, codigo_iso, valor_liquido AS valor
      FROM trusted_transactions WHERE tipo_transacao = 'RECEITA'
      UNION ALL
      SELECT 'data_competencia', id_transacao_natural, data_competencia, codigo_iso, valor_liquido
      FROM trusted_transactions
      UNION ALL
      SELECT 'data_' || kind, natural_id, data, entry.codigo_iso, valor FROM trusted_settlements)
WHERE data BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'
