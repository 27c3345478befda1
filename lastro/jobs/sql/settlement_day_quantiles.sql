SELECT kind, id_area_natural, ano, len(terms) AS n_settlements,
       terms[1] AS min_days, terms[-1] AS max_days,
       terms[(50 * len(terms) + 99) // 100] AS p50,
       terms[(90 * len(terms) + 99) // 100] AS p90,
       terms[(99 * len(terms) + 99) // 100] AS p99
FROM (SELECT kind, id_area_natural, year(data)::INT AS ano,
             list_sort(list((data - data_transacao)::INT)) AS terms
      FROM cash_movements GROUP BY ALL)
