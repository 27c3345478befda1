SELECT 'dim_moeda' AS dimension, codigo_iso AS natural_id, nome_moeda AS member_name,
       NULL AS member_type, vigencia_inicio, vigencia_fim, is_current
FROM trusted_currencies
UNION ALL
SELECT 'dim_area', id_area_natural, nome_area, NULL, vigencia_inicio, vigencia_fim, is_current
FROM trusted_areas
UNION ALL
SELECT 'dim_fornecedor_cliente', id_parceiro_natural, nome_fornecedor, tipo_fornecedor,
       vigencia_inicio, vigencia_fim, is_current
FROM trusted_partners
UNION ALL
SELECT 'dim_categoria_contabil', id_categoria_natural, nome_categoria, tipo_categoria,
       vigencia_inicio, vigencia_fim, is_current
FROM trusted_categories
UNION ALL
SELECT 'dim_funcionario', id_funcionario_natural, nome, tipo_contrato,
       vigencia_inicio, vigencia_fim, is_current
FROM trusted_employees
