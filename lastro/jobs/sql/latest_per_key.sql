SELECT tabela, natural_id, ingestion_id, ingestion_ts, row_seq, source_system,
       count(DISTINCT ingestion_id) OVER same AS n_deliveries,
       count(DISTINCT payload) OVER same AS n_payloads
FROM raw_deliveries
WHERE natural_id IS NOT NULL
WINDOW same AS (PARTITION BY tabela, natural_id)
QUALIFY row_number() OVER (
    same ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC) = 1
