SELECT code AS codigo_iso, clean(m.nome_moeda) AS nome_moeda, clean(simbolo) AS simbolo,
       clean(pais_referencia) AS pais_referencia,
       min(utc(ingestion_ts)::DATE) OVER (PARTITION BY code) AS vigencia_inicio,
       NULL::DATE AS vigencia_fim, true AS is_current
FROM (SELECT *, fold(codigo_iso) AS code FROM moedas) m
WHERE length(code) = 3 AND code != 'XXX' AND clean(m.nome_moeda) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC) = 1
