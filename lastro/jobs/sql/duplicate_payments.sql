SELECT id_pagamento_natural, lag(id_pagamento_natural) OVER alike AS previous_id,
       id_parceiro_natural, codigo_iso, valor_pago, data,
       (data - lag(data) OVER alike)::INT AS days_apart,
       id_transacao_natural = lag(id_transacao_natural) OVER alike AS same_transaction
FROM fact_payments
WHERE valor_pago > 0
WINDOW alike AS (
    PARTITION BY id_parceiro_natural, codigo_iso, valor_pago ORDER BY data, id_pagamento_natural)
QUALIFY days_apart <= 3
