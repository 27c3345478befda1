WITH delivered AS (
    SELECT tabela, count(*) AS raw_rows FROM raw_deliveries GROUP BY ALL
    UNION ALL SELECT 'moedas', count(*) FROM moedas
), accepted AS (
    SELECT 'areas' AS tabela, count(*) AS n FROM accepted_areas
    UNION ALL SELECT 'categorias_contabeis', count(*) FROM accepted_categories
    UNION ALL SELECT 'fornecedores_clientes', count(*) FROM accepted_partners
    UNION ALL SELECT 'funcionarios', count(*) FROM accepted_employees
    UNION ALL SELECT 'moedas', count(*) FROM moedas
    WHERE clean(nome_moeda) IS NOT NULL
      AND fold(codigo_iso) IN (SELECT codigo_iso FROM trusted_currencies)
    UNION ALL SELECT 'transacoes_financeiras', count(*) FROM transacoes_financeiras
    ANTI JOIN transaction_rejects USING (ingestion_id)
    UNION ALL SELECT 'pagamentos', count(*) FROM pagamentos
    ANTI JOIN (FROM settlement_rejects WHERE tabela = 'pagamentos') USING (ingestion_id)
    UNION ALL SELECT 'recebimentos', count(*) FROM recebimentos
    ANTI JOIN (FROM settlement_rejects WHERE tabela = 'recebimentos') USING (ingestion_id)
), kept AS (
    SELECT 'transacoes_financeiras' AS tabela, id_transacao_natural AS id, valor_liquido AS amount
    FROM trusted_transactions
    UNION ALL SELECT kind || 's', natural_id, valor FROM trusted_settlements
    UNION ALL SELECT 'moedas', codigo_iso, NULL FROM trusted_currencies
    UNION ALL SELECT 'areas', id_area_natural, NULL FROM trusted_areas
    UNION ALL SELECT 'categorias_contabeis', id_categoria_natural, NULL FROM trusted_categories
    UNION ALL SELECT 'fornecedores_clientes', id_parceiro_natural, NULL FROM trusted_partners
    UNION ALL SELECT 'funcionarios', id_funcionario_natural, NULL FROM trusted_employees
)
SELECT tabela, coalesce(max(raw_rows), 0) AS raw_rows,
       coalesce(max(raw_rows - n), 0) AS rejected_rows,
       count(id) AS stored_rows, count(DISTINCT id) AS natural_keys,
       if(tabela IN ('transacoes_financeiras', 'pagamentos', 'recebimentos'),
          coalesce(sum(amount), 0), NULL) AS control_total
FROM accepted LEFT JOIN delivered USING (tabela) LEFT JOIN kept USING (tabela)
GROUP BY tabela
