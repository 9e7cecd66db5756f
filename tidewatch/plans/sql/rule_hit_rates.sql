-- Per landing day and enabled rule: matched landed flows and their share of the day.
WITH f AS (
  SELECT row_number() OVER () AS rid, * FROM flow_lake WHERE flow_id IS NOT NULL
),
long AS (
  UNPIVOT (SELECT rid, COLUMNS(* EXCLUDE (rid, processing_time, date, hour))::DOUBLE FROM f)
  ON COLUMNS(* EXCLUDE (rid)) INTO NAME field VALUE v
),
rules AS (
  SELECT name, description, coalesce(explanation, '') AS explanation,
         coalesce(action, 'ALERT') AS action, logic, conditions
  FROM detection_rules WHERE enabled IS NULL OR enabled
),
conds AS (SELECT name, unnest(conditions) AS c FROM rules),
cond_hits AS (
  SELECT l.rid, k.name, count(*) AS n_true
  FROM conds k JOIN long l ON l.field = k.c.field
  WHERE l.v IS NOT NULL AND NOT (lower(l.v::DOUBLE::VARCHAR) = 'nan') AND (
        (k.c.op = '>' AND l.v > k.c.value) OR (k.c.op = '<' AND l.v < k.c.value)
     OR (k.c.op = '>=' AND l.v >= k.c.value) OR (k.c.op = '<=' AND l.v <= k.c.value)
     OR (k.c.op = '==' AND l.v = k.c.value))
  GROUP BY 1, 2
),
matches AS (
  SELECT f.rid, f.date, r.name
  FROM f CROSS JOIN rules r
  LEFT JOIN cond_hits h ON h.rid = f.rid AND h.name = r.name
  WHERE CASE WHEN r.logic IS NULL OR r.logic = 'AND' THEN coalesce(h.n_true, 0) = len(r.conditions)
             ELSE coalesce(h.n_true, 0) > 0 END
),
days AS (SELECT date, count(*) AS flows FROM flow_lake WHERE flow_id IS NOT NULL GROUP BY 1),
hits AS (SELECT date, name AS rule, count(*) AS hits FROM matches GROUP BY 1, 2)
SELECT d.date, r.name AS rule, coalesce(h.hits, 0)::BIGINT AS hits, d.flows,
       coalesce(h.hits, 0) / d.flows AS share
FROM days d CROSS JOIN rules r LEFT JOIN hits h ON h.date = d.date AND h.rule = r.name
