WITH year_ends AS (
    SELECT id_parceiro_natural, year(data) AS ano, tipo_fornecedor,
           coalesce(rating_credito, 'unrated') AS rating
    FROM (SELECT make_date(unnest([2022, 2023, 2024, 2025]), 12, 31) AS data)
    JOIN trusted_partners ON vigencia_inicio <= data AND coalesce(vigencia_fim > data, true)
)
SELECT b.ano::INT AS ano, a.rating AS rating_from, b.rating AS rating_to, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY b.ano, a.rating) AS share
FROM year_ends a
JOIN year_ends b ON b.id_parceiro_natural = a.id_parceiro_natural AND b.ano = a.ano + 1
WHERE a.tipo_fornecedor = 'CLIENTE'
GROUP BY b.ano, a.rating, b.rating
