-- The figures of every group as they were known on every load day, and then their differences.
WITH accepted AS (
    SELECT DISTINCT ON (id, load_day) read_id(id_transacao_raw) AS id,
           utc(ingestion_ts)::DATE AS load_day, read_date(data_transacao) AS day,
           read_id(id_area_raw) AS id_area_natural, coalesce(codigo_iso, 'XXX') AS codigo_iso,
           if(fold(tipo_transacao) = 'RECEITA', 1, -1) * read_amount(valor_liquido)::DECIMAL(28,2) AS net,
           fold(status_pagamento) != 'CANCELADO' AS is_live
    FROM transacoes_financeiras LEFT JOIN trusted_currencies ON codigo_iso = fold(moeda)
    WHERE ingestion_id NOT IN (SELECT ingestion_id FROM transaction_rejects)
    ORDER BY ingestion_ts DESC, row_seq DESC NULLS LAST, ingestion_id DESC
), counted AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start,
           lead(load_day, 1, 'infinity'::DATE) OVER (PARTITION BY id ORDER BY load_day) AS outdated
    FROM accepted
    QUALIFY is_live AND day IN (SELECT data FROM calendar_days)
), known AS (
    SELECT g.*, d.load_day, count(net) AS n_transactions, coalesce(sum(net), 0) AS resultado
    FROM (SELECT DISTINCT month_start, id_area_natural, codigo_iso FROM counted) g
    CROSS JOIN (SELECT DISTINCT load_day FROM accepted) d
    LEFT JOIN counted c ON c.month_start = g.month_start AND c.codigo_iso = g.codigo_iso
        AND c.id_area_natural = g.id_area_natural
        AND c.load_day <= d.load_day AND d.load_day < outdated
    GROUP BY ALL
)
SELECT month_start, id_area_natural, codigo_iso, load_day,
       n_transactions - lag(n_transactions, 1, 0) OVER earlier AS n_change,
       resultado - lag(resultado, 1, 0) OVER earlier AS resultado_change,
       n_transactions, resultado
FROM known
WINDOW earlier AS (PARTITION BY month_start, id_area_natural, codigo_iso ORDER BY load_day)
QUALIFY n_change != 0 OR resultado_change != 0
