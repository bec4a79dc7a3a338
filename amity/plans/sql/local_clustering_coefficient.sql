-- local_clustering_coefficient: continues the cleaned-input CTEs.
, two AS (SELECT user_a, user_b FROM pairs WHERE a_lists_b AND b_lists_a),
tri AS (
  SELECT t1.user_a AS x, t1.user_b AS y, t2.user_b AS z FROM two t1
  JOIN two t2 ON t2.user_a = t1.user_b
  JOIN two t3 ON t3.user_a = t1.user_a AND t3.user_b = t2.user_b
), members AS (SELECT x AS user_id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri),
k AS (SELECT user_id, count(*) AS k FROM (SELECT user_a AS user_id FROM two UNION ALL SELECT user_b FROM two) GROUP BY 1),
t AS (SELECT user_id, count(*) AS t FROM members GROUP BY 1)
SELECT k.user_id, k.k AS two_sided_degree, coalesce(t.t, 0) / (k.k * (k.k - 1) / 2.0) AS clustering
FROM k LEFT JOIN t USING (user_id) WHERE k.k >= 2
