WITH s AS (
    SELECT split, label, (100 - least(100, floor(std_intensity))) / 100.0 AS score
    FROM image_metadata WHERE label IN (0, 1) AND NOT isnan(std_intensity)
),
c AS (
    SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM s GROUP BY split, score
),
w AS (
    SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY score DESC) AS tp,
           sum(neg) OVER (PARTITION BY split ORDER BY score DESC) AS fp,
           sum(pos) OVER (PARTITION BY split) AS p, sum(neg) OVER (PARTITION BY split) AS n,
           coalesce(sum(pos) OVER (PARTITION BY split ORDER BY score DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM c
),
chosen AS (
    SELECT coalesce(max(score) FILTER (WHERE k = 1), 0.5) AS t FROM (
        SELECT score, row_number() OVER (ORDER BY tp * n - fp * p DESC, score DESC) AS k
        FROM w WHERE split = 'val' AND p > 0 AND n > 0)
),
auc AS (
    SELECT split, sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) AS roc_auc
    FROM w GROUP BY split HAVING sum(pos) > 0 AND sum(neg) > 0
),
runs AS (
    SELECT 'test' AS name, 'test' AS split, score, label, t AS threshold FROM s, chosen WHERE split = 'test'
    UNION ALL
    SELECT 'test (always pneumonia)', 'test', 1.0, label, 0.5 FROM s WHERE split = 'test'
    UNION ALL
    SELECT 'val', 'val', score, label, t FROM s, chosen WHERE split = 'val'
),
cm AS (
    SELECT name, split, any_value(threshold) AS threshold,
           count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn,
           count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
           count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn,
           count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp
    FROM runs GROUP BY name, split
)
SELECT name, threshold, tn + fp + fn + tp AS n, (tp + tn) / nullif(tn + fp + fn + tp, 0) AS accuracy,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
       CASE WHEN name LIKE '%always%' THEN (CASE WHEN tp > 0 AND fp > 0 THEN 0.5 END) ELSE auc.roc_auc END AS roc_auc,
       tn, fp, fn, tp
FROM cm LEFT JOIN auc USING (split)
