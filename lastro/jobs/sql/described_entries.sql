-- Each entry of the fact with the master versions that it points to, as structs.
SELECT f.*, a AS area, p AS partner, c AS category, e AS employee
FROM fact_transactions f
JOIN trusted_areas a ON a.id_area_natural = f.id_area_natural AND a.vigencia_inicio = f.area_inicio
JOIN trusted_partners p
    ON p.id_parceiro_natural = f.id_parceiro_natural AND p.vigencia_inicio = parceiro_inicio
JOIN trusted_categories c
    ON c.id_categoria_natural = f.id_categoria_natural AND c.vigencia_inicio = categoria_inicio
LEFT JOIN trusted_employees e
    ON e.id_funcionario_natural = f.id_funcionario_natural AND e.vigencia_inicio = funcionario_inicio
