-- The cascade's decisions per first landing day against the true labels.
WITH d AS (
WITH f AS (
  SELECT flow_id,
         coalesce(spkts > 80 AND sload > 50000 AND NOT (lower(sload::DOUBLE::VARCHAR) = 'nan') AND sintpkt < 0.01 AND NOT (lower(sintpkt::DOUBLE::VARCHAR) = 'nan'), false) AS dos,
         coalesce(spkts > 40 AND ct_src_dport_ltm > 1 AND sintpkt < 0.05 AND NOT (lower(sintpkt::DOUBLE::VARCHAR) = 'nan'), false) AS recon
  FROM flow_lake WHERE flow_id IS NOT NULL
),
s AS (SELECT flow_id, bool_or(dos) AS dos, bool_or(recon) AS recon FROM f GROUP BY 1),
p AS (
  SELECT version, threshold FROM model_versions
  WHERE model_name = 'flow_classifier' AND stage = 'Production' ORDER BY version DESC LIMIT 1
),
sc AS (
  SELECT flow_id, ml_score,
         least(greatest(coalesce(p.threshold, 0.5), 0.2), 0.6) AS t,
         row_number() OVER (PARTITION BY flow_id ORDER BY scored_at DESC, ml_score DESC) AS rn
  FROM flow_scores JOIN p ON model_version = p.version WHERE ml_score IS NOT NULL
)
SELECT s.flow_id,
       CASE WHEN dos OR recon THEN 'RULE' WHEN sc.ml_score IS NOT NULL THEN 'ML' ELSE 'NONE' END AS source,
       CASE WHEN dos THEN 'BLOCK' WHEN recon THEN 'ALERT' WHEN sc.ml_score IS NULL THEN NULL
            WHEN sc.ml_score >= t THEN 'BLOCK' WHEN sc.ml_score >= 0.7 * t THEN 'ALERT' ELSE 'ALLOW' END AS decision,
       CASE WHEN dos OR recon THEN NULL ELSE sc.ml_score END AS ml_score
FROM s LEFT JOIN sc ON s.flow_id = sc.flow_id AND sc.rn = 1
),
l AS (SELECT flow_id, max(label) AS label, min(date) AS date FROM flow_lake WHERE flow_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT date, count(*) FILTER (WHERE label = 1) AS attacks, count(*) FILTER (WHERE label = 0) AS normals,
         count(*) FILTER (WHERE label = 1 AND decision IN ('BLOCK', 'ALERT') AND source = 'RULE') AS caught_by_rules,
         count(*) FILTER (WHERE label = 1 AND decision IN ('BLOCK', 'ALERT') AND source = 'ML') AS caught_by_model,
         count(*) FILTER (WHERE label = 1 AND coalesce(decision, 'NONE') NOT IN ('BLOCK', 'ALERT')) AS missed,
         count(*) FILTER (WHERE label = 1 AND decision IS NULL) AS undecided,
         count(*) FILTER (WHERE label = 0 AND decision IN ('BLOCK', 'ALERT')) AS false_alarms
  FROM l JOIN d USING (flow_id) WHERE label IS NOT NULL GROUP BY 1
)
SELECT *, coalesce((caught_by_rules + caught_by_model) / nullif(attacks, 0)::DOUBLE, 0) AS recall,
       coalesce((caught_by_rules + caught_by_model)
                / nullif(caught_by_rules + caught_by_model + false_alarms, 0)::DOUBLE, 0) AS precision
FROM c
