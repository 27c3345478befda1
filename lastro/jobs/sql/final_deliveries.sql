-- The latest accepted delivery of each ledger entry.
SELECT DISTINCT ON (id_transacao_natural) read_id(id_transacao_raw) AS id_transacao_natural,
       read_date(data_transacao) AS day, *
FROM transacoes_financeiras
WHERE ingestion_id NOT IN (SELECT ingestion_id FROM transaction_rejects)
ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
