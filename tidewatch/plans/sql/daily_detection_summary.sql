-- Flows per first landing day, decision source and decision.
WITH f AS (
  SELECT flow_id, date,
         coalesce(spkts > 80 AND sload > 50000 AND NOT (lower(sload::DOUBLE::VARCHAR) = 'nan') AND sintpkt < 0.01 AND NOT (lower(sintpkt::DOUBLE::VARCHAR) = 'nan'), false) AS dos,
         coalesce(spkts > 40 AND ct_src_dport_ltm > 1 AND sintpkt < 0.05 AND NOT (lower(sintpkt::DOUBLE::VARCHAR) = 'nan'), false) AS recon
  FROM flow_lake WHERE flow_id IS NOT NULL
),
s AS (SELECT flow_id, bool_or(dos) AS dos, bool_or(recon) AS recon, min(date) AS first_date FROM f GROUP BY 1),
p AS (
  SELECT version, threshold FROM model_versions
  WHERE model_name = 'flow_classifier' AND stage = 'Production' ORDER BY version DESC LIMIT 1
),
sc AS (
  SELECT flow_id, ml_score,
         least(greatest(coalesce(p.threshold, 0.5), 0.2), 0.6) AS t,
         row_number() OVER (PARTITION BY flow_id ORDER BY scored_at DESC, ml_score DESC) AS rn
  FROM flow_scores JOIN p ON model_version = p.version WHERE ml_score IS NOT NULL
),
d AS (
  SELECT s.first_date,
         CASE WHEN dos OR recon THEN 'RULE' WHEN sc.ml_score IS NOT NULL THEN 'ML' ELSE 'NONE' END AS source,
         CASE WHEN dos THEN 'BLOCK' WHEN recon THEN 'ALERT' WHEN sc.ml_score IS NULL THEN NULL
              WHEN sc.ml_score >= t THEN 'BLOCK' WHEN sc.ml_score >= 0.7 * t THEN 'ALERT' ELSE 'ALLOW' END AS decision
  FROM s LEFT JOIN sc ON s.flow_id = sc.flow_id AND sc.rn = 1
)
SELECT first_date AS date, source, decision, count(*) AS flows FROM d GROUP BY 1, 2, 3
