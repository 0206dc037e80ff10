-- Profiles listing each merchant category (once per profile) over the segment's profiles.
WITH t AS (SELECT customer_segment, count(*) AS n FROM customer_profiles GROUP BY customer_segment),
d AS (
  SELECT customer_segment, unnest(list_distinct(behavioral_metrics.frequent_merchant_categories)) AS category
  FROM customer_profiles WHERE behavioral_metrics.frequent_merchant_categories IS NOT NULL),
c AS (SELECT customer_segment, category, count(*) AS customers FROM d GROUP BY customer_segment, category)
SELECT c.customer_segment, c.category, c.customers, c.customers::DOUBLE / t.n AS share
FROM c JOIN t ON c.customer_segment IS NOT DISTINCT FROM t.customer_segment
