SELECT id_transacao_natural, codigo_iso,
       coalesce(taxa_cambio, if(codigo_iso = 'BRL', 1, NULL)) AS rate_used,
       try_cast(round(valor_bruto::DECIMAL(38,2) * rate_used, 2) AS DECIMAL(18,2)) AS bruto_brl,
       try_cast(round(valor_liquido::DECIMAL(38,2) * rate_used, 2) AS DECIMAL(18,2)) AS liquido_brl
FROM fact_transactions
