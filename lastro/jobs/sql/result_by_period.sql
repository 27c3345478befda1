SELECT codigo_iso, level, period, count(*) AS n_transactions, sum(revenue) AS receita,
       sum(expense) AS despesa, sum(revenue) - sum(expense) AS resultado
FROM (SELECT *, unnest(['month', 'quarter', 'semester', 'year', 'total']) AS level,
             unnest([strftime(data, '%Y-%m'), year(data) || '-Q' || quarter(data),
                     year(data) || '-S' || ((month(data) + 5) // 6), year(data)::VARCHAR, 'ALL'])
                 AS period
      FROM live_entries)
GROUP BY ALL
