-- Decision band and prediction of each distinct logged score by the clamped threshold.
WITH s AS (SELECT DISTINCT * FROM flow_scores WHERE ml_score IS NOT NULL),
th AS (SELECT version AS model_version, max(coalesce(threshold, 0.5)) AS threshold
       FROM model_versions WHERE model_name = 'flow_classifier' GROUP BY 1),
x AS (SELECT s.*, least(greatest(coalesce(th.threshold, 0.5), 0.2), 0.6) AS t
      FROM s LEFT JOIN th USING (model_version))
SELECT flow_id, model_version, scored_at, ml_score,
       CASE WHEN ml_score >= t THEN 'BLOCK' WHEN ml_score >= 0.7 * t THEN 'ALERT' ELSE 'ALLOW' END AS decision,
       CASE WHEN ml_score > t THEN 1 ELSE 0 END AS prediction
FROM x
