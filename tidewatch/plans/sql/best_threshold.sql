-- Highest precision with recall >= 0.75 (ties to the lowest threshold); else 0.5 and 0.
WITH s AS (SELECT DISTINCT * FROM flow_scores WHERE ml_score IS NOT NULL),
lab AS (SELECT flow_id, max(label) AS label FROM flow_lake
        WHERE flow_id IS NOT NULL AND label IS NOT NULL GROUP BY 1),
sc AS (SELECT s.*, lab.label FROM s JOIN lab USING (flow_id)),
c AS (SELECT model_version, ml_score AS threshold,
             count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM sc GROUP BY 1, 2),
cum AS (SELECT model_version, threshold,
               sum(pos) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS tp,
               sum(neg) OVER (PARTITION BY model_version ORDER BY threshold DESC) AS fp,
               sum(pos) OVER (PARTITION BY model_version) AS allpos
        FROM c),
pts AS (SELECT model_version, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
               tp::DOUBLE / (tp + fp) AS precision,
               CASE WHEN allpos > 0 THEN tp::DOUBLE / allpos END AS recall
        FROM cum),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version
                                        ORDER BY precision DESC, threshold ASC) AS rn
           FROM pts WHERE recall >= 0.75),
v AS (SELECT DISTINCT model_version FROM sc)
SELECT v.model_version, coalesce(r.threshold, 0.5) AS threshold,
       least(greatest(coalesce(r.threshold, 0.5), 0.2), 0.6) AS clamped,
       coalesce(r.precision, 0.0) AS precision
FROM v LEFT JOIN ranked r ON r.model_version = v.model_version AND r.rn = 1
