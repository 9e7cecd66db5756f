-- Accuracy, error rate, attack precision/recall, macro and weighted F1 per version.
WITH s AS (SELECT DISTINCT * FROM flow_scores WHERE ml_score IS NOT NULL),
lab AS (SELECT flow_id, max(label) AS label FROM flow_lake
        WHERE flow_id IS NOT NULL AND label IS NOT NULL GROUP BY 1),
sc AS (SELECT s.*, lab.label FROM s JOIN lab USING (flow_id)),
th AS (SELECT version AS model_version, max(coalesce(threshold, 0.5)) AS threshold
       FROM model_versions WHERE model_name = 'flow_classifier' GROUP BY 1),
p AS (SELECT sc.*, coalesce(th.threshold, 0.5) AS t,
             CASE WHEN ml_score > coalesce(th.threshold, 0.5) THEN 1 ELSE 0 END AS prediction
      FROM sc LEFT JOIN th USING (model_version)),
w AS (SELECT model_version,
             count(*) FILTER (WHERE label <> 1 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
      FROM p GROUP BY 1),
r AS (SELECT model_version, tn + fp + fn + tp AS n, tn, fp, fn, tp,
             CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0.0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0.0 END AS r0
      FROM w),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f1_0
      FROM r)
SELECT model_version, n::BIGINT AS rows,
       CASE WHEN n > 0 THEN (tn + tp)::DOUBLE / n ELSE 0.0 END AS accuracy,
       1.0 - CASE WHEN n > 0 THEN (tn + tp)::DOUBLE / n ELSE 0.0 END AS error_rate,
       p1 AS precision, r1 AS recall, (f1_0 + f1_1) / 2 AS macro_f1,
       CASE WHEN n > 0 THEN (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n ELSE 0.0 END AS weighted_f1
FROM f
