SELECT DISTINCT ingestion_id,
       trim(regexp_replace(coalesce(descricao, ''), '[\x{0}-\x{20}\x{7f}-\x{a0}]+', ' ', 'g'), ' ')
           AS descricao_limpa,
       descricao_limpa IS DISTINCT FROM descricao AS changed
FROM transacoes_financeiras
