-- Mean score and BLOCK / ALERT counts per hour and version.
WITH th AS (SELECT version AS model_version, max(coalesce(threshold, 0.5)) AS threshold
            FROM model_versions WHERE model_name = 'flow_classifier' GROUP BY 1),
s AS (SELECT DISTINCT * FROM flow_scores WHERE ml_score IS NOT NULL AND NOT isnan(ml_score)),
b AS (SELECT date_trunc('hour', scored_at) AS hour, model_version, ml_score,
             least(greatest(coalesce(threshold, 0.5), 0.2), 0.6) AS t
      FROM s LEFT JOIN th USING (model_version))
SELECT hour, model_version, count(*) AS scored, avg(ml_score) AS mean_score,
       count(*) FILTER (WHERE ml_score >= t) AS blocked,
       count(*) FILTER (WHERE ml_score < t AND ml_score >= 0.7::DOUBLE * t) AS alerted
FROM b GROUP BY 1, 2
