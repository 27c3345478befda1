SELECT natural_id AS id_pagamento_natural, id_transacao_natural, data AS data_pagamento,
       valor AS valor_pago, metodo AS metodo_pagamento, entry.codigo_iso, comprovante, source_system
FROM trusted_settlements
WHERE kind = 'pagamento'
