-- One row per raw row and payload column.
SELECT tabela, ingestion_id, ingestion_ts, source_system, natural_id,
       unnest(names) AS column_name, unnest(payload) AS stored_value
FROM raw_deliveries
