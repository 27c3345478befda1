SELECT id_area_raw::VARCHAR AS id, utc(ingestion_ts)::DATE AS day,
       {codigo_area: clean(codigo_area), nome_area: clean(nome_area),
        gestor_responsavel: clean(gestor_responsavel), email_gestor: clean(email_gestor)} AS state,
       source_system, ingestion_ts, row_seq, ingestion_id
FROM areas
WHERE id IS NOT NULL AND clean(codigo_area) IS NOT NULL AND clean(nome_area) IS NOT NULL
