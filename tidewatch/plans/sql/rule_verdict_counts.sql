-- Rows decided by the rule table (BLOCK beats ALERT) and rows left for the model.
WITH f AS (
  SELECT row_number() OVER () AS rid, * FROM flow_lake WHERE flow_id IS NOT NULL
),
long AS (
  UNPIVOT (SELECT rid, COLUMNS(* EXCLUDE (rid, processing_time, date, hour))::DOUBLE FROM f)
  ON COLUMNS(* EXCLUDE (rid)) INTO NAME field VALUE v
),
rules AS (
  SELECT name, coalesce(action, 'ALERT') AS action, logic, conditions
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
per_row AS (
  SELECT f.rid,
         bool_or(r.action = 'BLOCK' AND CASE WHEN r.logic IS NULL OR r.logic = 'AND'
             THEN coalesce(h.n_true, 0) = len(r.conditions) ELSE coalesce(h.n_true, 0) > 0 END) AS blk,
         bool_or(r.action = 'ALERT' AND CASE WHEN r.logic IS NULL OR r.logic = 'AND'
             THEN coalesce(h.n_true, 0) = len(r.conditions) ELSE coalesce(h.n_true, 0) > 0 END) AS alr
  FROM f LEFT JOIN rules r ON true
  LEFT JOIN cond_hits h ON h.rid = f.rid AND h.name = r.name
  GROUP BY f.rid
)
SELECT CASE WHEN coalesce(blk, false) THEN 'BLOCK' WHEN coalesce(alr, false) THEN 'ALERT' ELSE 'MODEL' END AS verdict,
       count(*) AS rows
FROM per_row GROUP BY 1
