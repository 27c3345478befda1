WITH series AS (
    SELECT id_area_natural, codigo_iso, min(data) AS opened FROM daily_flows GROUP BY ALL
), dense AS (
    SELECT data, id_area_natural, codigo_iso,
           coalesce(entradas, 0) AS entradas, coalesce(saidas, 0) AS saidas
    FROM series JOIN calendar_days ON data >= opened
    LEFT JOIN daily_flows USING (data, id_area_natural, codigo_iso)
)
SELECT dense.*, inicio AS area_inicio,
       sum(entradas - saidas) OVER (PARTITION BY id_area_natural, codigo_iso ORDER BY data)
           AS saldo_final,
       saldo_final - entradas + saidas AS saldo_inicial
FROM dense
JOIN member_spans ON master = 'area' AND id = id_area_natural AND data BETWEEN first_day AND last_day
