WITH scored AS (
    SELECT split, label, 1 - settled_share AS score FROM refined_to_features
), pairs AS (
    SELECT split, avg((sign(bad.score - good.score) + 1) / 2) AS auc
    FROM scored bad JOIN scored good USING (split)
    WHERE bad.label = 1 AND good.label = 0
    GROUP BY ALL
)
SELECT split, count(*) AS n,
       count(*) FILTER (label = 1 AND score >= 0.25) AS tp,
       count(*) FILTER (label = 0 AND score >= 0.25) AS fp,
       count(*) FILTER (label = 1 AND score < 0.25) AS fn,
       count(*) FILTER (label = 0 AND score < 0.25) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, max(auc) AS auc
FROM scored LEFT JOIN pairs USING (split)
GROUP BY split
