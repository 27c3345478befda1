SELECT id_area_natural, codigo_iso, grain, date_trunc(grain, data)::DATE AS period_start,
       count(*) AS n_days, first(b.saldo_inicial ORDER BY data) AS saldo_inicial,
       sum(b.entradas) AS entradas, sum(b.saidas) AS saidas,
       last(b.saldo_final ORDER BY data) AS saldo_final, min(b.saldo_final) AS lowest_balance
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM fact_daily_balances) b
GROUP BY ALL
