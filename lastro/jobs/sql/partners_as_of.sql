SELECT id_parceiro_natural, p.vigencia_inicio, p.vigencia_fim, p.nome_fornecedor,
       p.tipo_fornecedor, p.estado, p.rating_credito, c.vigencia_inicio AS inicio_current,
       c.nome_fornecedor AS nome_current, c.rating_credito AS rating_current
FROM trusted_partners p JOIN trusted_partners c USING (id_parceiro_natural)
WHERE c.is_current AND p.vigencia_inicio <= DATE '2024-06-30'
  AND coalesce(p.vigencia_fim > DATE '2024-06-30', true)
