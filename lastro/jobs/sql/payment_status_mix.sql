SELECT codigo_iso, tipo_transacao, forma_pagamento,
       count(*) FILTER (status_pagamento = 'Pago') AS n_pago,
       count(*) FILTER (status_pagamento = 'Pendente') AS n_pendente,
       count(*) FILTER (status_pagamento = 'Cancelado') AS n_cancelado,
       sum(if(status_pagamento = 'Pago', valor_liquido, 0)) AS valor_pago,
       sum(if(status_pagamento = 'Pendente', valor_liquido, 0)) AS valor_pendente,
       sum(if(status_pagamento = 'Cancelado', valor_liquido, 0)) AS valor_cancelado
FROM fact_transactions
GROUP BY ALL
