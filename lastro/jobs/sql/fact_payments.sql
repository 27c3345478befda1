SELECT natural_id AS id_pagamento_natural, data, id_transacao_natural, entry.id_parceiro_natural,
       entry.parceiro_inicio, entry.id_funcionario_natural, entry.funcionario_inicio,
       entry.codigo_iso, valor AS valor_pago, metodo AS metodo_pagamento, comprovante
FROM fact_settlements
WHERE kind = 'pagamento'
