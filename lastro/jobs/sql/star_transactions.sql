SELECT id_transacao_natural, data, ano, trimestre, nome_mes, nome_dia_semana, eh_feriado,
       area.nome_area, area.gestor_responsavel,
       partner.nome_fornecedor AS nome_parceiro, partner.estado, partner.rating_credito,
       category.nome_categoria, category.codigo_contabil,
       employee.nome AS nome_funcionario, employee.cargo,
       codigo_iso, nome_moeda, tipo_transacao, status_pagamento, valor_bruto, valor_liquido
FROM described_entries
JOIN dim_calendar USING (data)
LEFT JOIN trusted_currencies USING (codigo_iso)
