SELECT unnest(['csv', 'jsonl', 'parquet']) AS file_format, id_transacao_natural, data_transacao,
       codigo_iso, valor_liquido, taxa_cambio, numero_documento, descricao_limpa
FROM trusted_transactions
