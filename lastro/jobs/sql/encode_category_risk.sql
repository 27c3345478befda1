WITH customers AS (
    SELECT id_parceiro_natural, label, split,
           if(split = 'train', ('0x' || md5(id_parceiro_natural)[1:8])::BIGINT % 100 % 3, NULL)::INT
               AS own_fold,
           unnest(['setor_atuacao', 'rating_credito', 'estado', 'cidade']) AS feature,
           unnest([p.setor_atuacao, p.rating_credito, estado, cidade]) AS category
    FROM refined_to_features JOIN trusted_partners p USING (id_parceiro_natural)
    WHERE vigencia_inicio <= '2024-12-31' AND coalesce(vigencia_fim > '2024-12-31', true)
), compared AS (
    SELECT c.id_parceiro_natural, c.feature, c.category, c.split, c.own_fold AS fold,
           count(base.label) FILTER (base.category IS NOT DISTINCT FROM c.category) AS n_peers,
           count(*) FILTER (base.category IS NOT DISTINCT FROM c.category AND base.label = 1) AS n_bad,
           coalesce(avg(base.label), 0.5) AS prior
    FROM customers c
    LEFT JOIN customers base ON base.feature = c.feature AND base.own_fold != coalesce(c.own_fold, -1)
    GROUP BY ALL
)
SELECT *, (n_bad + 10 * prior) / (n_peers + 10) AS value FROM compared
