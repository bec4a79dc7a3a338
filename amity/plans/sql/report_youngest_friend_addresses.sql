-- report_youngest_friend_addresses: continues the cleaned-input CTEs.
, youngest AS (
  SELECT e.user_id, min(a.age) AS min_friend_age FROM edges e JOIN ages a ON a.user_id = e.friend_id GROUP BY 1
), ranked AS (
  SELECT user_id, min_friend_age FROM youngest ORDER BY min_friend_age DESC, user_id LIMIT 10
), rendered AS (
  SELECT CAST(r.user_id AS VARCHAR) AS k,
         CAST(r.user_id AS VARCHAR) || chr(9) ||
         CASE WHEN p.user_id IS NULL THEN 'null,' || CAST(r.min_friend_age AS VARCHAR)
              ELSE p.address || ',' || p.city || ',' || p.state || ',' || CAST(r.min_friend_age AS VARCHAR) END AS line
  FROM ranked r LEFT JOIN profiles p USING (user_id)
)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS line_no, line FROM rendered
