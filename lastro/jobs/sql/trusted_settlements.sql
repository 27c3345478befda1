-- Payments and receipts under common names, each with its whole transaction in the struct "entry".
WITH newest AS (
    SELECT DISTINCT ON (tabela, natural_id) tabela, natural_id, source_system,
           payload[2] AS id_transacao_natural, payload[3] AS day, payload[4] AS amount,
           payload[5] AS means, payload[6] AS voucher
    FROM raw_deliveries ANTI JOIN settlement_rejects USING (tabela, ingestion_id)
    WHERE tabela IN ('pagamentos', 'recebimentos')
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
)
SELECT rtrim(tabela, 's') AS kind, natural_id, id_transacao_natural, read_date(day) AS data,
       read_amount(amount) AS valor, fold(means) AS metodo, clean(voucher) AS comprovante,
       s.source_system, t AS entry
FROM newest s JOIN trusted_transactions t USING (id_transacao_natural)
