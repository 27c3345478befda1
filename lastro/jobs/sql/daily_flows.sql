SELECT data, id_area_natural, codigo_iso, count(*) AS n_movements,
       sum(entrada) AS entradas, sum(saida) AS saidas
FROM cash_movements
GROUP BY ALL
