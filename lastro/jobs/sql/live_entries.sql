SELECT *, if(tipo_transacao = 'RECEITA', valor_liquido, 0) AS revenue,
       if(tipo_transacao = 'DESPESA', valor_liquido, 0) AS expense
FROM fact_transactions
WHERE status_pagamento != 'Cancelado'
