SELECT tabela, source_system, source_entity, count(*) AS n_rows,
       count(DISTINCT ingestion_id) AS n_deliveries,
       count(*) - count(natural_id) AS n_null_ids,
       count(DISTINCT natural_id) AS n_keys,
       count(DISTINCT raw_row_hash) AS n_hashes,
       count(DISTINCT ingestion_id) - count(DISTINCT payload) AS n_replays,
       min(ingestion_ts) AS first_load, max(ingestion_ts) AS last_load
FROM raw_deliveries
GROUP BY ALL
