-- triangle_count: continues the cleaned-input CTEs.
, two AS (SELECT user_a, user_b FROM pairs WHERE a_lists_b AND b_lists_a)
SELECT count(*) AS triangles FROM two t1
JOIN two t2 ON t2.user_a = t1.user_b
JOIN two t3 ON t3.user_a = t1.user_a AND t3.user_b = t2.user_b
