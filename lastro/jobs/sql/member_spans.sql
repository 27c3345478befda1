-- The days for which each master version answers; a first version answers for all earlier days.
SELECT master, id, vigencia_inicio AS inicio,
       if(row_number() OVER (PARTITION BY master, id ORDER BY vigencia_inicio) = 1,
          DATE '0001-01-01', vigencia_inicio) AS first_day,
       coalesce(vigencia_fim - 1, DATE '9999-12-31') AS last_day
FROM (SELECT 'area' AS master, id_area_natural AS id, vigencia_inicio, vigencia_fim
      FROM trusted_areas
      UNION ALL
      SELECT 'categoria', id_categoria_natural, vigencia_inicio, vigencia_fim
      FROM trusted_categories
      UNION ALL
      SELECT 'fornecedor', id_parceiro_natural, vigencia_inicio, vigencia_fim FROM trusted_partners
      UNION ALL
      SELECT 'funcionario', id_funcionario_natural, vigencia_inicio, vigencia_fim
      FROM trusted_employees)
