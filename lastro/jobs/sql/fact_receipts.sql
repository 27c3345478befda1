SELECT natural_id AS id_recebimento_natural, data, id_transacao_natural, entry.id_parceiro_natural,
       entry.parceiro_inicio, entry.id_funcionario_natural, entry.funcionario_inicio,
       entry.codigo_iso, valor AS valor_recebido, metodo AS metodo_recebimento, comprovante
FROM fact_settlements
WHERE kind = 'recebimento'
