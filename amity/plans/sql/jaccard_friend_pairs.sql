-- jaccard_friend_pairs: continues the cleaned-input CTEs.
, deg AS (SELECT user_id, count(*) AS d FROM edges GROUP BY 1)
SELECT c.user_a, c.user_b, c.mutual_count,
       da.d + db.d - c.mutual_count - 2 AS union_count,
       CASE WHEN da.d + db.d - c.mutual_count - 2 = 0 THEN 0.0
            ELSE c.mutual_count / (da.d + db.d - c.mutual_count - 2) END AS jaccard
FROM mutual_counts c JOIN pairs p USING (user_a, user_b)
JOIN deg da ON da.user_id = c.user_a JOIN deg db ON db.user_id = c.user_b
WHERE p.a_lists_b AND p.b_lists_a
