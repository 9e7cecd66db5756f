-- At most 50 sampled flows per normalised attack category, by seeded hash.
WITH s AS (
  SELECT flow_id, attack_label, ('0x' || substr(md5(flow_id::VARCHAR || ':42'), 1, 15))::BIGINT AS h FROM flow_records ORDER BY h LIMIT 10000
),
c AS (
  SELECT flow_id, lower(regexp_replace(attack_label, '^\s+|\s+$', '', 'g')) AS attack_label, h
  FROM s WHERE attack_label IS NOT NULL
)
SELECT flow_id, attack_label, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY attack_label ORDER BY h) AS rank FROM c)
WHERE rank <= 50
