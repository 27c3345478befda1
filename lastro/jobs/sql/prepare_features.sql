WITH numbers AS (
    SELECT id_parceiro_natural, split,
           unnest(['n_receivables', 'volume_brl', 'recency_days', 'avg_term_days', 'settled_share',
                   'open_0_30', 'open_31_60', 'open_61_90', 'open_over_90']) AS feature,
           unnest([n_receivables, volume_brl, recency_days, avg_term_days, settled_share,
                   open_0_30, open_31_60, open_61_90, open_over_90]::DOUBLE[]) AS given
    FROM refined_to_features
), centred AS (
    SELECT *, avg(given) FILTER (split = 'train') OVER (PARTITION BY feature) AS mean,
           coalesce(given, mean) AS imputed
    FROM numbers
), scaled AS (
    SELECT *, (imputed - mean) / nullif(
        stddev_samp(imputed) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS score
    FROM centred
), categories AS (
    SELECT id_parceiro_natural, split, unnest(['setor_atuacao', 'rating_credito']) AS feature,
           unnest([setor_atuacao, rating_credito]) AS category
    FROM refined_to_features
)
SELECT id_parceiro_natural, split, feature, if(abs(score) > 1e-9, score, 0) AS value FROM scaled
UNION ALL
SELECT id_parceiro_natural, split,
       concat(feature, '=',
              if(bool_or(split = 'train') OVER (PARTITION BY feature, category), category, '')), 1
FROM categories
