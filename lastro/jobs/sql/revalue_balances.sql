WITH quotes AS (
    SELECT codigo_iso, data, list_sort(list(taxa_cambio))[(count(*) + 1) // 2] AS quote
    FROM fact_transactions
    WHERE taxa_cambio > 0 AND codigo_iso NOT IN ('BRL', 'XXX')
    GROUP BY ALL
), rated AS (
    SELECT b.*, if(b.codigo_iso = 'BRL', 1, today.quote) AS rate, today.data AS rate_date,
           if(b.codigo_iso = 'BRL', 1, earlier.quote) AS rate_before
    FROM fact_daily_balances b
    ASOF LEFT JOIN quotes today ON b.codigo_iso = today.codigo_iso AND b.data >= today.data
    ASOF LEFT JOIN quotes earlier ON b.codigo_iso = earlier.codigo_iso AND b.data > earlier.data
)
SELECT data, id_area_natural, codigo_iso, saldo_final, rate, rate_date,
       round(saldo_final * rate, 2) AS saldo_brl,
       round(saldo_inicial * (rate - rate_before), 2) AS exchange_gain
FROM rated
