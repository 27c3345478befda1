SELECT * REPLACE (utc(ingestion_ts) AS ingestion_ts) FROM transacoes_financeiras
