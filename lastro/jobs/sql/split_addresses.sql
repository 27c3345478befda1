WITH cut AS (
    SELECT DISTINCT ingestion_id, clean(endereco) AS address,
           [clean(piece) FOR piece IN string_split(endereco, ',')[2:]] AS pieces
    FROM fornecedores_clientes
), placed AS (
    SELECT *,
           CASE WHEN regexp_full_match(pieces[-1], '(?s).+ - [A-Za-z]{2}') THEN -1
                WHEN regexp_full_match(pieces[-2], '(?s).+ - [A-Za-z]{2}') THEN -2 END AS place,
           left(pieces[place], -5) AS city
    FROM cut
)
SELECT ingestion_id, address AS endereco, clean(city) AS cidade,
       upper(right(pieces[place], 2)) AS estado, if(place = -2, pieces[-1], NULL) AS pais
FROM placed
