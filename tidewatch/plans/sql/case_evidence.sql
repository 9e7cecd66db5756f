-- Per lookup: match count, mean similarity, support, confidences and attack types.
WITH cur AS (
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
)
SELECT query_id, flow_id, matches, avg_similarity, support, confidences, hypotheses FROM evs
