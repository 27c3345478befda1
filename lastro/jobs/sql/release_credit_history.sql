-- HMAC under the secret "trial": its bytes, padded to 64, with 0x36 and with 0x5c mixed in.
WITH pads AS (
    SELECT encode(rpad('BD_WZ', 64, '6')) AS inner_pad, encode(rpad('(.5=0', 64, '\')) AS outer_pad
), receivables AS (
    FROM reconcile_settlements WHERE tipo_transacao = 'RECEITA'
), by_city AS (
    SELECT *, count(*) OVER (PARTITION BY setor_atuacao, estado, cidade) < 5 AS no_city
    FROM trusted_partners SEMI JOIN receivables USING (id_parceiro_natural)
    WHERE is_current
), by_state AS (
    SELECT *, no_city AND count(*) OVER (PARTITION BY no_city, setor_atuacao, estado) < 5 AS no_state
    FROM by_city
), by_sector AS (
    SELECT *, no_state AND count(*) OVER (PARTITION BY no_state, setor_atuacao) < 5 AS no_sector
    FROM by_state
)
SELECT sha256(outer_pad || unhex(sha256(inner_pad || encode('transacao:' || id_transacao_natural))))
           AS entry_token,
       sha256(outer_pad || unhex(sha256(inner_pad || encode('parceiro:' || id_parceiro_natural))))
           AS partner_token,
       date_trunc('month', data)::DATE AS month_start, codigo_iso, status_pagamento, valor_liquido,
       settled, if(no_sector, NULL, setor_atuacao) AS setor_atuacao,
       if(no_state, NULL, estado) AS estado, if(no_city, NULL, cidade) AS cidade,
       no_city::INT + no_state::INT + no_sector::INT AS suppressed
FROM receivables
JOIN (SELECT id_transacao_natural, data FROM fact_transactions) USING (id_transacao_natural)
JOIN by_sector USING (id_parceiro_natural)
CROSS JOIN pads
