SELECT id_categoria_raw::VARCHAR AS id, utc(ingestion_ts)::DATE AS day,
       {nome_categoria: clean(nome_categoria), tipo_categoria: fold(tipo_categoria),
        codigo_contabil: clean(codigo_contabil)} AS state,
       source_system, ingestion_ts, row_seq, ingestion_id
FROM categorias_contabeis
WHERE id IS NOT NULL AND clean(nome_categoria) IS NOT NULL AND clean(codigo_contabil) IS NOT NULL
  AND fold(tipo_categoria) IN ('RECEITA', 'DESPESA')
