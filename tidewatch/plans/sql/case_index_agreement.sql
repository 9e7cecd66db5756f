-- How often the three nearest other cases of a case share its attack type.
WITH cur AS (
  SELECT namespace, id, "values"::DOUBLE[] AS v, metadata.attack_label AS raw
  FROM case_index
  QUALIFY upserted_at = max(upserted_at) OVER (PARTITION BY namespace, id)
),
c AS (
  SELECT row_number() OVER () AS r, namespace, id, v,
         coalesce(nullif(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS attack_type
  FROM cur WHERE v IS NOT NULL AND list_dot_product(v, v) > 0
),
n AS (
  SELECT a.namespace, a.attack_type, b.attack_type AS near_type
  FROM c a JOIN c b ON a.namespace = b.namespace AND a.id <> b.id AND len(a.v) = len(b.v)
  QUALIFY row_number() OVER (PARTITION BY a.r ORDER BY round(
      list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 12) DESC,
      b.id, b.attack_type) <= 3
),
g AS (
  SELECT namespace, attack_type, avg((near_type = attack_type)::INTEGER) AS agreement FROM n GROUP BY 1, 2
),
o AS (
  SELECT namespace, attack_type, near_type AS confused_with FROM n WHERE near_type <> attack_type
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY namespace, attack_type ORDER BY count(*) DESC, near_type) = 1
)
SELECT namespace, attack_type, count(*) AS cases, any_value(agreement) AS agreement,
       any_value(confused_with) AS confused_with
FROM c LEFT JOIN g USING (namespace, attack_type) LEFT JOIN o USING (namespace, attack_type) GROUP BY 1, 2
