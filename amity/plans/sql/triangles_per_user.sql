-- triangles_per_user: continues the cleaned-input CTEs.
, two AS (SELECT user_a, user_b FROM pairs WHERE a_lists_b AND b_lists_a),
tri AS (
  SELECT t1.user_a AS x, t1.user_b AS y, t2.user_b AS z FROM two t1
  JOIN two t2 ON t2.user_a = t1.user_b
  JOIN two t3 ON t3.user_a = t1.user_a AND t3.user_b = t2.user_b
), members AS (SELECT x AS user_id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri),
nodes AS (SELECT user_a AS user_id FROM two UNION SELECT user_b FROM two)
SELECT n.user_id, count(m.user_id) AS triangles FROM nodes n LEFT JOIN members m USING (user_id) GROUP BY 1
