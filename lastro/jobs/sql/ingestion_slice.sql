SELECT id_transacao_raw, data_transacao, valor_liquido, status_pagamento, ingestion_id,
       utc(t.ingestion_ts) AS ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
FROM transacoes_financeiras t
WHERE utc(t.ingestion_ts) > TIMESTAMP '2025-01-01' AND utc(t.ingestion_ts) <= TIMESTAMP '2025-07-01'
  AND source_system IN ('ERP_FILIAIS', 'PLANILHA')
