SELECT id_fornecedor_raw::VARCHAR AS id, utc(ingestion_ts)::DATE AS day,
       {nome_fornecedor: clean(nome_fornecedor), tipo_fornecedor: fold(tipo_fornecedor),
        documento: digits(cnpj_cpf), contato_email: contato_email,
        contato_telefone: contato_telefone, endereco: a.endereco, pais: pais, estado: estado,
        cidade: cidade} AS details,
       ingestion_ts, row_seq, ingestion_id
FROM fornecedores_clientes
JOIN split_contacts USING (ingestion_id)
JOIN split_addresses a USING (ingestion_id)
WHERE id IS NOT NULL AND clean(nome_fornecedor) IS NOT NULL
  AND fold(tipo_fornecedor) IN ('CLIENTE', 'FORNECEDOR')
