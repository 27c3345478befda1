SELECT DISTINCT tabela, ingestion_id, column_name, source_system
FROM raw_values
WHERE stored_value IS NULL
  AND column_name NOT IN ('gestor_responsavel', 'email_gestor', 'cnpj_cpf', 'contato', 'endereco',
                          'salario', 'moeda', 'descricao', 'comprovante')
