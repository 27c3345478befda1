SELECT unnest([name FOR name IN [
           if(in_star AND data_transacao BETWEEN '2024-03-25' AND '2024-04-05', 'tempo', NULL),
           if(in_star AND id_area_natural = '105', 'area', NULL),
           if(in_star AND id_parceiro_natural IN ('7', '1010'), 'parceiro', NULL),
           if(in_star AND id_categoria_natural = '305', 'categoria', NULL),
           if(strftime(data_competencia, '%Y-%m') = '2024-06', 'competencia', NULL)
       ] IF name IS NOT NULL]) AS selection,
       id_transacao_natural, data_transacao, data_competencia, id_area_natural,
       id_parceiro_natural, id_categoria_natural, tipo_transacao, valor_liquido
FROM (SELECT *, id_transacao_natural IN (SELECT id_transacao_natural FROM fact_transactions) AS in_star
      FROM trusted_transactions)
