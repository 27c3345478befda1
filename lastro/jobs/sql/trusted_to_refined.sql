WITH built AS (
    SELECT 'dim_tempo' AS tabela, count(*) AS stored_rows, NULL AS control_total FROM calendar_days
    UNION ALL SELECT 'dim_moeda', count(*), NULL FROM trusted_currencies
    UNION ALL SELECT 'dim_area', count(*), NULL FROM trusted_areas
    UNION ALL SELECT 'dim_fornecedor_cliente', count(*), NULL FROM trusted_partners
    UNION ALL SELECT 'dim_categoria_contabil', count(*), NULL FROM trusted_categories
    UNION ALL SELECT 'dim_funcionario', count(*), NULL FROM trusted_employees
    UNION ALL SELECT 'fact_transacoes_financeiras', count(*), coalesce(sum(valor_liquido), 0)
    FROM fact_transactions
    UNION ALL SELECT 'fact_pagamentos', count(*), coalesce(sum(valor_pago), 0) FROM fact_payments
    UNION ALL SELECT 'fact_recebimentos', count(*), coalesce(sum(valor_recebido), 0)
    FROM fact_receipts
    UNION ALL SELECT 'fact_saldos_diarios', count(*), coalesce(sum(saldo_final), 0)
    FROM fact_daily_balances
)
SELECT tabela, stored_rows,
       (SELECT count(*) FROM fact_rejects r WHERE r.tabela = built.tabela) AS rejected_rows,
       control_total
FROM built
