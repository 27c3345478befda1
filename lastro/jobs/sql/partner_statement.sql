SELECT id_parceiro_natural, codigo_iso, row_number() OVER account AS line_number, data, kind,
       natural_id, amount, sum(amount) OVER account AS balance
FROM (SELECT id_parceiro_natural, codigo_iso, data, 'lancamento' AS kind,
             id_transacao_natural AS natural_id, revenue - expense AS amount
      FROM live_entries
      UNION ALL
      SELECT id_parceiro_natural, codigo_iso, data, kind, settlement_id, saida - entrada
      FROM cash_movements)
WINDOW account AS (PARTITION BY id_parceiro_natural, codigo_iso ORDER BY data, kind, natural_id)
