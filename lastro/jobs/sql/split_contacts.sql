WITH cut AS (
    SELECT DISTINCT ingestion_id, id_fornecedor_raw::VARCHAR AS natural_id,
           [clean(piece) FOR piece IN string_split(contato, ';')] AS pieces
    FROM fornecedores_clientes
)
SELECT ingestion_id, natural_id,
       [lower(piece) FOR piece IN pieces
        IF regexp_full_match(piece, '[^@]+@[^@]+')
           AND NOT regexp_matches(piece, '[ \t\r\n\x{a0}]')][1] AS contato_email,
       [digits(piece) FOR piece IN pieces
        IF NOT contains(piece, '@') AND length(digits(piece)) BETWEEN 10 AND 13][1]
           AS contato_telefone
FROM cut
