WITH daily AS (
    SELECT DISTINCT ON (id, day) * FROM accepted_areas
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY day)
)
SELECT id AS id_area_natural, state.*, day AS vigencia_inicio,
       lead(day) OVER (PARTITION BY id ORDER BY day) AS vigencia_fim,
       vigencia_fim IS NULL AS is_current, source_system
FROM changes
