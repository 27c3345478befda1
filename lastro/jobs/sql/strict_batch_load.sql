SELECT t.source_system, utc(ingestion_ts)::DATE AS load_day,
       count(DISTINCT t.ingestion_id) AS n_deliveries, count(DISTINCT r.ingestion_id) AS n_bad,
       min(r.ingestion_id) AS first_bad, n_bad = 0 AS committed,
       if(n_bad = 0, n_deliveries, 0) AS n_written
FROM transacoes_financeiras t LEFT JOIN transaction_rejects r ON r.ingestion_id = t.ingestion_id
GROUP BY 1, 2
