WITH daily AS (
    SELECT DISTINCT ON (id, day) * FROM accepted_employees
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), notices AS (
    SELECT DISTINCT ON (id, day) id_funcionario_raw::VARCHAR AS id, utc(ingestion_ts)::DATE AS day,
           read_date(data_demissao) AS leaves
    FROM funcionarios_complemento
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), states AS (
    SELECT d.id, d.day, struct_insert(details, data_demissao := leaves) AS state
    FROM (SELECT id, day FROM daily UNION SELECT id, day FROM notices) d
    ASOF JOIN daily e ON e.id = d.id AND e.day <= d.day
    ASOF LEFT JOIN notices n ON n.id = d.id AND n.day <= d.day
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY day)
)
SELECT id AS id_funcionario_natural, state.*,
       (SELECT coalesce(max(a.vigencia_inicio) FILTER (a.vigencia_inicio <= day),
                        min(a.vigencia_inicio))
        FROM trusted_areas a WHERE a.id_area_natural = state.id_area_natural) AS area_inicio,
       if(state.data_demissao <= DATE '2025-12-31', 'INATIVO', 'ATIVO') AS status_funcionario,
       day AS vigencia_inicio, lead(day) OVER (PARTITION BY id ORDER BY day) AS vigencia_fim,
       vigencia_fim IS NULL AS is_current
FROM changes
