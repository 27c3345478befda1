SELECT codigo_iso,
       grouping(codigo_area, setor_atuacao, tipo_categoria, tipo_contrato)::INT AS rolled_up,
       codigo_area, setor_atuacao, tipo_categoria, tipo_contrato, count(*) AS n_transactions,
       count(DISTINCT id_parceiro_natural) AS n_partners,
       sum(revenue) AS receita, sum(expense) AS despesa
FROM (SELECT l.*, area.codigo_area, partner.setor_atuacao, category.tipo_categoria,
             employee.tipo_contrato
      FROM live_entries l JOIN described_entries USING (id_transacao_natural))
GROUP BY codigo_iso, CUBE (codigo_area, setor_atuacao, tipo_categoria, tipo_contrato)
