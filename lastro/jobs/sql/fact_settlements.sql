SELECT s.* EXCLUDE (entry), f AS entry,
       (kind = 'recebimento') = (tipo_transacao = 'RECEITA') AS settles_entry
FROM trusted_settlements s JOIN fact_transactions f USING (id_transacao_natural)
WHERE s.data IN (SELECT data FROM calendar_days)
