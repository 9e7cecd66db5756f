-- Exact ROC area: positives times negatives scored lower, plus half the ties.
WITH s AS (SELECT DISTINCT * FROM flow_scores WHERE ml_score IS NOT NULL),
lab AS (SELECT flow_id, max(label) AS label FROM flow_lake
        WHERE flow_id IS NOT NULL AND label IS NOT NULL GROUP BY 1),
sc AS (SELECT s.*, lab.label FROM s JOIN lab USING (flow_id)),
c AS (SELECT model_version, ml_score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM sc GROUP BY 1, 2),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY ml_score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT model_version,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM cum GROUP BY 1
