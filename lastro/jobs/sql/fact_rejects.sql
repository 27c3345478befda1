SELECT 'fact_transacoes_financeiras' AS tabela, id_transacao_natural AS natural_id,
       data_transacao AS data, valor_liquido AS valor, 'outside_calendar' AS reason
FROM trusted_transactions ANTI JOIN fact_transactions USING (id_transacao_natural)
UNION ALL
SELECT 'fact_' || kind || 's', natural_id, data, valor,
       if(data IN (SELECT data FROM calendar_days), 'parent_rejected', 'outside_calendar')
FROM trusted_settlements ANTI JOIN fact_settlements USING (kind, natural_id)
