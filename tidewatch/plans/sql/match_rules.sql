-- Enabled rules of the rule table tested on each landed flow, via a long (row, field, value) form.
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
  SELECT f.rid, f.flow_id, f.processing_time, r.name, r.description, r.explanation, r.action
  FROM f CROSS JOIN rules r
  LEFT JOIN cond_hits h ON h.rid = f.rid AND h.name = r.name
  WHERE CASE WHEN r.logic IS NULL OR r.logic = 'AND' THEN coalesce(h.n_true, 0) = len(r.conditions)
             ELSE coalesce(h.n_true, 0) > 0 END
)
SELECT flow_id, processing_time,
       list(name ORDER BY name) AS matched_rules,
       list(description ORDER BY name) AS reasons,
       list(explanation ORDER BY name) AS explanations,
       list(action ORDER BY name) AS actions,
       list_sort(list_distinct(list(name))) AS attack_hypothesis
FROM matches GROUP BY rid, flow_id, processing_time
