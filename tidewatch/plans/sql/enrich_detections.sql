-- Model-decided flows with similar-case evidence; an empty hypothesis takes the neighbours' types.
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
lsc AS (
  SELECT flow_id, ml_score,
         least(greatest(coalesce(p.threshold, 0.5), 0.2), 0.6) AS t,
         row_number() OVER (PARTITION BY flow_id ORDER BY scored_at DESC, ml_score DESC) AS rn
  FROM flow_scores JOIN p ON model_version = p.version WHERE ml_score IS NOT NULL
),
dec AS (
SELECT s.flow_id,
       CASE WHEN dos OR recon THEN 'RULE' WHEN lsc.ml_score IS NOT NULL THEN 'ML' ELSE 'NONE' END AS source,
       CASE WHEN dos THEN 'BLOCK' WHEN recon THEN 'ALERT' WHEN lsc.ml_score IS NULL THEN NULL
            WHEN lsc.ml_score >= t THEN 'BLOCK' WHEN lsc.ml_score >= 0.7 * t THEN 'ALERT' ELSE 'ALLOW' END AS decision,
       CASE WHEN dos OR recon THEN NULL ELSE lsc.ml_score END AS ml_score
FROM s LEFT JOIN lsc ON s.flow_id = lsc.flow_id AND lsc.rn = 1
),
cur AS (
  SELECT c.* FROM case_index c
  JOIN (SELECT namespace, id, max(upserted_at) AS m FROM case_index GROUP BY 1, 2) n
    ON c.namespace = n.namespace AND c.id = n.id AND c.upserted_at = n.m
),
q AS (SELECT query_id, flow_id, namespace, list_transform(vec, lambda x: x::DOUBLE) AS v FROM case_queries
      WHERE vec IS NOT NULL AND list_sum(list_transform(vec, lambda x: x::DOUBLE * x::DOUBLE)) > 0),
c AS (SELECT namespace, id, metadata, list_transform(values, lambda x: x::DOUBLE) AS v FROM cur
      WHERE values IS NOT NULL AND list_sum(list_transform(values, lambda x: x::DOUBLE * x::DOUBLE)) > 0),
pairs AS (
  SELECT q.query_id, c.id, c.metadata,
         list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS similarity
  FROM q JOIN c ON q.namespace = c.namespace AND len(q.v) = len(c.v)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, id ASC) AS rank FROM pairs
),
sc AS (
  SELECT query_id, rank::INTEGER AS rank, id AS case_id, similarity,
         CASE WHEN metadata.attack_label IS NULL OR metadata.attack_label = '' THEN 'unknown'
              ELSE metadata.attack_label END AS attack_type,
         metadata.label AS label
  FROM ranked WHERE rank <= 3
),
ev AS (
  SELECT cq.query_id, cq.flow_id, count(sc.rank)::INTEGER AS matches,
         coalesce(avg(sc.similarity), 0.0) AS avg_similarity,
         coalesce(list(CASE WHEN sc.similarity > 0.8 THEN 'high' WHEN sc.similarity > 0.6 THEN 'medium' ELSE 'low' END
                       ORDER BY sc.rank) FILTER (WHERE sc.rank IS NOT NULL), []::VARCHAR[]) AS confidences,
         coalesce(list_sort(list_distinct(list(sc.attack_type) FILTER (WHERE sc.rank IS NOT NULL))), []::VARCHAR[]) AS hypotheses
  FROM case_queries cq LEFT JOIN sc USING (query_id) GROUP BY cq.query_id, cq.flow_id
),
evs AS (
  SELECT *, CASE WHEN matches = 0 THEN 'none' WHEN avg_similarity > 0.75 THEN 'strong'
                 WHEN avg_similarity > 0.6 THEN 'moderate' ELSE 'weak' END AS support
  FROM ev
),
per_flow AS (
  SELECT e.flow_id, list_sort(list_distinct(flatten(list(e.hypotheses)))) AS attack_hypothesis,
         arg_max(e.support, (cq.queried_at, e.query_id)) AS support,
         arg_max(e.avg_similarity, (cq.queried_at, e.query_id)) AS avg_similarity
  FROM evs e JOIN case_queries cq USING (query_id) GROUP BY e.flow_id
)
SELECT d.flow_id, d.decision, p.attack_hypothesis, p.support, p.avg_similarity
FROM dec d JOIN per_flow p USING (flow_id) WHERE d.source = 'ML'
