SELECT id_funcionario_raw::VARCHAR AS id, utc(ingestion_ts)::DATE AS day,
       {nome: clean(nome), cpf: digits(cpf), cargo: clean(cargo), id_area_natural: id_area_natural,
        data_admissao: read_date(data_admissao), tipo_contrato: word} AS details,
       ingestion_ts, row_seq, ingestion_id
FROM funcionarios
JOIN resolve_departments USING (ingestion_id)
JOIN code_words ON column_name = 'tipo_contrato' AND fold(word) = fold(tipo_contrato)
WHERE id IS NOT NULL AND clean(nome) IS NOT NULL AND digits(cpf) IS NOT NULL
  AND clean(cargo) IS NOT NULL AND id_area_natural IS NOT NULL
  AND read_date(data_admissao) IS NOT NULL
