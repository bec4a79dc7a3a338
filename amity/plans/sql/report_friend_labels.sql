-- report_friend_labels: continues the cleaned-input CTEs.
, top_pair AS (
  SELECT user_a, user_b FROM mutual_counts ORDER BY mutual_count DESC, user_a, user_b LIMIT 1
), top_labels AS (
  SELECT p.user_a, p.user_b,
         string_agg(pr.first_name || ':' || pr.state, ',' ORDER BY m.friend_id)
           FILTER (WHERE pr.user_id IS NOT NULL) AS labels
  FROM pairs p JOIN top_pair USING (user_a, user_b)
  LEFT JOIN mutual m USING (user_a, user_b)
  LEFT JOIN profiles pr ON pr.user_id = m.friend_id
  GROUP BY 1, 2
)
SELECT CAST(1 AS BIGINT) AS line_no,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || '[' || coalesce(labels, '') || ']' AS line
FROM top_labels
