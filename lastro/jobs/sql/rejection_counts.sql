SELECT tabela, source_system, rule, count(*) AS n_deliveries, sum(n_copies)::BIGINT AS n_rows
FROM (SELECT *, unnest(string_split(reasons, ',')) AS rule
      FROM (SELECT tabela, source_system, reasons, n_copies FROM master_rejects
            UNION ALL
            SELECT 'transacoes_financeiras', source_system, reasons, n_copies
            FROM transaction_rejects
            UNION ALL
            SELECT tabela, source_system, reasons, n_copies
            FROM settlement_rejects
            JOIN (SELECT DISTINCT tabela, ingestion_id, source_system FROM raw_deliveries)
                USING (tabela, ingestion_id)))
GROUP BY ALL
