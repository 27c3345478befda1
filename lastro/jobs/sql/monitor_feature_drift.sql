WITH sides AS (
    SELECT * FROM monthly_credit_features
    UNION ALL BY NAME SELECT * FROM refined_to_features WHERE split = 'train'
), long AS (
    SELECT cutoff,
           unnest(['n_receivables', 'volume_brl', 'recency_days', 'avg_term_days', 'settled_share',
                   'open_0_30', 'open_31_60', 'open_61_90', 'open_over_90']) AS feature,
           unnest([n_receivables, volume_brl, recency_days, avg_term_days, settled_share,
                   open_0_30, open_31_60, open_61_90, open_over_90]) AS number,
           NULL AS category
    FROM sides
    UNION ALL
    SELECT cutoff, unnest(['setor_atuacao', 'rating_credito']), NULL,
           unnest([setor_atuacao, rating_credito])
    FROM sides
), deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list_sort(list(number)) AS sorted FROM long
          WHERE cutoff IS NULL AND number IS NOT NULL GROUP BY ALL)
), binned AS (
    SELECT cutoff, feature,
           if(number IS NULL, category,
              coalesce(len([e FOR e IN edges IF e < number]), 0)::VARCHAR) AS bin
    FROM long LEFT JOIN deciles USING (feature)
), counted AS (
    SELECT c.cutoff, feature, bin, count(b.cutoff) AS now, count(*) - count(b.cutoff) AS base
    FROM (SELECT DISTINCT cutoff FROM monthly_credit_features) c
    JOIN binned b ON coalesce(b.cutoff = c.cutoff, true)
    GROUP BY ALL
), shares AS (
    SELECT *, (now + 0.5) / sum(now + 0.5) OVER cell AS c, (base + 0.5) / sum(base + 0.5) OVER cell AS b
    FROM counted WINDOW cell AS (PARTITION BY cutoff, feature)
)
SELECT cutoff, feature, sum(now)::BIGINT AS n_customers, count(*) AS n_bins,
       if(sum(base) > 0, sum((c - b) * ln(c / b)), NULL) AS psi
FROM shares
GROUP BY ALL
