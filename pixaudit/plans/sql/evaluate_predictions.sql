WITH s AS (
    SELECT split, label, (100 - least(100, floor(std_intensity))) / 100.0 AS score
    FROM image_metadata WHERE label IN (0, 1) AND NOT isnan(std_intensity)
),
cm AS (
    SELECT split, count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
           count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
           count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
           count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
    FROM s GROUP BY split
),
c AS (
    SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM s GROUP BY split, score
),
w AS (
    SELECT *, coalesce(sum(pos) OVER (PARTITION BY split ORDER BY score DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM c
),
auc AS (
    SELECT split, sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) AS roc_auc
    FROM w GROUP BY split HAVING sum(pos) > 0 AND sum(neg) > 0
)
SELECT split, tn + fp + fn + tp AS n, (tp + tn) / nullif(tn + fp + fn + tp, 0) AS accuracy,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy, roc_auc, tn, fp, fn, tp
FROM cm LEFT JOIN auc USING (split)
