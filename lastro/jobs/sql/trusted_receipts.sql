SELECT natural_id AS id_recebimento_natural, id_transacao_natural, data AS data_recebimento,
       valor AS valor_recebido, metodo AS metodo_recebimento, entry.codigo_iso, comprovante,
       source_system
FROM trusted_settlements
WHERE kind = 'recebimento'
