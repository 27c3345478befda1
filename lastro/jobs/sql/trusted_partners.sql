WITH daily AS (
    SELECT DISTINCT ON (id, day) * FROM accepted_partners
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), reviews AS (
    SELECT DISTINCT ON (id, day) id_fornecedor_raw::VARCHAR AS id, utc(ingestion_ts)::DATE AS day,
           clean(setor_atuacao) AS sector, fold(rating_credito) AS rating
    FROM parceiros_complemento
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), states AS (
    SELECT d.id, d.day,
           struct_insert(details, setor_atuacao := sector, rating_credito := rating) AS state
    FROM (SELECT id, day FROM daily UNION SELECT id, day FROM reviews) d
    ASOF JOIN daily p ON p.id = d.id AND p.day <= d.day
    ASOF LEFT JOIN reviews r ON r.id = d.id AND r.day <= d.day
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY day)
)
SELECT id AS id_parceiro_natural, state.*, day AS vigencia_inicio,
       lead(day) OVER (PARTITION BY id ORDER BY day) AS vigencia_fim,
       vigencia_fim IS NULL AS is_current
FROM changes
