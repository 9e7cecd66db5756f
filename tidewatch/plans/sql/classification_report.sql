-- Per-class precision, recall, F1 and support; 0/0 gives 0.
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
m AS (SELECT model_version, 0 AS class, tn AS ok, tn + fn AS predicted, tn + fp AS support FROM w
      UNION ALL
      SELECT model_version, 1, tp, tp + fp, tp + fn FROM w),
r AS (SELECT model_version, class,
             CASE WHEN predicted > 0 THEN ok::DOUBLE / predicted ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN ok::DOUBLE / support ELSE 0.0 END AS recall, support
      FROM m)
SELECT model_version, class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       support::BIGINT AS support
FROM r
