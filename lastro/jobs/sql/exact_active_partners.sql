SELECT area AS id_area_natural, period, count(*) AS n_transactions,
       count(DISTINCT id_parceiro_natural) AS n_partners
FROM (SELECT *, unnest([id_area_natural, 'ALL']) AS area
      FROM (SELECT *, unnest([strftime(data, '%Y-%m'), strftime(data, '%Y'), 'ALL']) AS period
            FROM live_entries))
GROUP BY ALL
