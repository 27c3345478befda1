SELECT kind, natural_id AS settlement_id, s.data, id_transacao_natural,
       entry.data AS data_transacao, entry.id_area_natural, entry.id_parceiro_natural,
       entry.codigo_iso, if(kind = 'recebimento', valor, 0) AS entrada,
       if(kind = 'pagamento', valor, 0) AS saida
FROM fact_settlements s
WHERE entry.status_pagamento != 'Cancelado'
