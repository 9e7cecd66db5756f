-- Promotion checks per scored version against the production champion.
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
q AS (SELECT model_version,
             CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall
      FROM w),
lat AS (SELECT model_version, coalesce(avg(latency_ms), 0.0) / 1000.0 AS latency FROM p GROUP BY 1),
ch AS (SELECT coalesce(recall, 0.0) AS c_recall, coalesce(precision, 0.0) AS c_precision
       FROM model_versions WHERE model_name = 'flow_classifier' AND stage = 'Production'
       ORDER BY version DESC LIMIT 1),
x AS (SELECT q.*, lat.latency, ch.c_recall, ch.c_precision, ch.c_recall IS NOT NULL AS has
      FROM q JOIN lat USING (model_version) LEFT JOIN ch ON true),
r AS (SELECT model_version, list_filter([
        CASE WHEN recall < 0.95 THEN 'Recall too low: ' || printf('%.4f', recall) || ' < 0.95' END,
        CASE WHEN precision < 0.70 THEN 'Precision too low: ' || printf('%.4f', precision) || ' < 0.70' END,
        CASE WHEN latency > 0.5 THEN 'Latency too high: ' || printf('%.4f', latency) || ' > 0.5' END,
        CASE WHEN has AND recall < c_recall THEN 'Recall worse than production: '
             || printf('%.4f', recall) || ' < ' || printf('%.4f', c_recall) END,
        CASE WHEN has AND precision + 0.02 < c_precision THEN 'Precision dropped too much: '
             || printf('%.4f', precision) || ' < ' || printf('%.4f', c_precision) END],
        lambda e: e IS NOT NULL) AS reasons
      FROM x)
SELECT model_version, len(reasons) = 0 AS passed, reasons FROM r
