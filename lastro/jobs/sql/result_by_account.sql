SELECT codigo_iso, tipo_transacao, ['class', 'group', 'item'][depth] AS level,
       if(regexp_full_match(code, '\d+\.\d+\.\d+'),
          array_to_string(string_split(code, '.')[1:depth], '.'), '?') AS account,
       count(*) AS n_transactions, sum(e.valor_bruto) AS valor_bruto,
       sum(e.valor_liquido) AS valor_liquido,
       sum(e.valor_bruto) - sum(e.valor_liquido) AS deductions
FROM (SELECT *, category.codigo_contabil AS code, unnest([1, 2, 3]) AS depth
      FROM described_entries WHERE status_pagamento != 'Cancelado') e
GROUP BY ALL
