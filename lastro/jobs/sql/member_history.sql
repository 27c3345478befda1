WITH cells AS (
    UNPIVOT (SELECT id_parceiro_natural, vigencia_inicio,
                    [COLUMNS(* EXCLUDE (id_parceiro_natural, vigencia_inicio, vigencia_fim,
                                        is_current))]
             FROM trusted_partners)
    ON COLUMNS(* EXCLUDE (id_parceiro_natural, vigencia_inicio)) INTO NAME attribute VALUE cell
), changes AS (
    SELECT id_parceiro_natural, vigencia_inicio,
           string_agg(attribute, ',' ORDER BY attribute) AS changed
    FROM (SELECT * FROM cells
          QUALIFY cell IS DISTINCT FROM lag(cell, 1, cell) OVER (
              PARTITION BY id_parceiro_natural, attribute ORDER BY vigencia_inicio))
    GROUP BY ALL
)
SELECT id_parceiro_natural,
       (row_number() OVER (PARTITION BY id_parceiro_natural ORDER BY vigencia_inicio))::INT
           AS version_number,
       vigencia_inicio, vigencia_fim, is_current, nome_fornecedor, rating_credito, changed
FROM trusted_partners LEFT JOIN changes USING (id_parceiro_natural, vigencia_inicio)
WHERE id_parceiro_natural IN (
    SELECT id_parceiro_natural FROM trusted_transactions WHERE status_pagamento = 'Pendente')
