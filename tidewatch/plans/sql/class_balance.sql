-- Attack/normal counts, shares, ratio and positive-class weight of labelled landed flows.
WITH c AS (
  SELECT count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives
  FROM flow_lake WHERE flow_id IS NOT NULL AND label IN (0, 1)
)
SELECT negatives, positives,
       CASE WHEN negatives + positives > 0 THEN positives::DOUBLE / (negatives + positives) END AS positive_share,
       CASE WHEN negatives + positives > 0 THEN negatives::DOUBLE / (negatives + positives) END AS negative_share,
       CASE WHEN negatives > 0 THEN positives::DOUBLE / negatives END AS ratio,
       CASE WHEN positives > 0 THEN negatives::DOUBLE / positives END AS class_weight
FROM c
