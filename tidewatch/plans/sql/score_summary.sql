-- Score range and mean per version; rows above / not above its threshold.
WITH s AS (SELECT DISTINCT * FROM flow_scores WHERE ml_score IS NOT NULL),
th AS (SELECT version AS model_version, max(coalesce(threshold, 0.5)) AS threshold
       FROM model_versions WHERE model_name = 'flow_classifier' GROUP BY 1)
SELECT model_version, min(ml_score) AS min_score, max(ml_score) AS max_score,
       avg(ml_score) AS mean_score,
       count(*) FILTER (WHERE ml_score > coalesce(th.threshold, 0.5)) AS positive,
       count(*) FILTER (WHERE NOT ml_score > coalesce(th.threshold, 0.5)) AS negative
FROM s LEFT JOIN th USING (model_version) GROUP BY 1
