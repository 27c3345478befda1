-- Every row of the seven raw tables, with its payload as parallel lists of names and stored texts.
WITH stacked AS (
    SELECT 'transacoes_financeiras' AS tabela,
           ['id_transacao_raw', 'data_transacao', 'data_competencia', 'id_area_raw',
            'id_fornecedor_raw', 'tipo_transacao', 'valor_bruto', 'valor_liquido', 'moeda',
            'descricao', 'id_categoria_raw', 'forma_pagamento', 'status_pagamento'] AS names,
           [id_transacao_raw, data_transacao, data_competencia, id_area_raw,
            id_fornecedor_raw, tipo_transacao, valor_bruto, valor_liquido, moeda,
            descricao, id_categoria_raw, forma_pagamento, status_pagamento] AS payload,
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM transacoes_financeiras
    UNION ALL
    SELECT 'pagamentos',
           ['id_pagamento_raw', 'id_transacao_raw', 'data_pagamento', 'valor_pago',
            'metodo_pagamento', 'comprovante'],
           [id_pagamento_raw::VARCHAR, id_transacao_raw::VARCHAR, data_pagamento, valor_pago,
            metodo_pagamento, comprovante],
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM pagamentos
    UNION ALL
    SELECT 'recebimentos',
           ['id_recebimento_raw', 'id_transacao_raw', 'data_recebimento', 'valor_recebido',
            'metodo_recebimento', 'comprovante'],
           [id_recebimento_raw::VARCHAR, id_transacao_raw::VARCHAR, data_recebimento,
            valor_recebido, metodo_recebimento, comprovante],
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM recebimentos
    UNION ALL
    SELECT 'fornecedores_clientes',
           ['id_fornecedor_raw', 'nome_fornecedor', 'tipo_fornecedor', 'cnpj_cpf', 'contato',
            'endereco'],
           [id_fornecedor_raw::VARCHAR, nome_fornecedor, tipo_fornecedor, cnpj_cpf, contato,
            endereco],
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM fornecedores_clientes
    UNION ALL
    SELECT 'funcionarios',
           ['id_funcionario_raw', 'nome', 'cpf', 'cargo', 'departamento', 'data_admissao',
            'salario', 'tipo_contrato'],
           [id_funcionario_raw::VARCHAR, nome, cpf, cargo, departamento, data_admissao,
            salario, tipo_contrato],
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM funcionarios
    UNION ALL
    SELECT 'areas',
           ['id_area_raw', 'codigo_area', 'nome_area', 'gestor_responsavel', 'email_gestor'],
           [id_area_raw::VARCHAR, codigo_area, nome_area, gestor_responsavel, email_gestor],
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM areas
    UNION ALL
    SELECT 'categorias_contabeis',
           ['id_categoria_raw', 'nome_categoria', 'tipo_categoria', 'codigo_contabil'],
           [id_categoria_raw::VARCHAR, nome_categoria, tipo_categoria, codigo_contabil],
           ingestion_id, ingestion_ts, source_system, source_entity, row_seq, raw_row_hash
    FROM categorias_contabeis
)
SELECT * REPLACE (utc(ingestion_ts) AS ingestion_ts), read_id(stored_id) AS natural_id
FROM (SELECT *, payload[1] AS stored_id FROM stacked)
