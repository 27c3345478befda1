WITH asked AS (
    (SELECT id_transacao_natural FROM trusted_transactions
     ORDER BY valor_liquido DESC, id_transacao_natural LIMIT 100)
    UNION SELECT unnest(['0', 'no-such-id'])
), delivered AS (
    SELECT DISTINCT tabela, ingestion_id, natural_id, ingestion_ts, row_seq,
           tabela = 'transacoes_financeiras' AS is_entry,
           payload[if(is_entry, 1, 2)] AS entry_id, payload[if(is_entry, 2, 3)] AS day,
           payload[if(is_entry, 8, 4)] AS amount
    FROM raw_deliveries
), refused AS (
    SELECT 'transacoes_financeiras' AS tabela, ingestion_id, reasons FROM transaction_rejects
    UNION ALL SELECT tabela, ingestion_id, reasons FROM settlement_rejects
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tabela, natural_id, reasons IS NULL
        ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC) AS recency
    FROM delivered LEFT JOIN refused USING (tabela, ingestion_id)
)
SELECT id_transacao_natural, d.tabela, ingestion_id, d.natural_id, ingestion_ts,
       read_date(day) AS data, read_amount(amount) AS valor,
       CASE WHEN reasons IS NOT NULL THEN 'rejected'
            WHEN recency > 1 THEN 'superseded'
            WHEN reason IS NOT NULL THEN 'trusted_only'
            ELSE 'published' END AS fate
FROM ranked d
JOIN asked ON id_transacao_natural = read_id(entry_id)
LEFT JOIN fact_rejects r ON r.tabela = 'fact_' || d.tabela AND r.natural_id = d.natural_id
