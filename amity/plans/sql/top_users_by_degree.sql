-- top_users_by_degree: continues the cleaned-input CTEs.
, d AS (
  SELECT e.user_id, count(*) AS friends, count(r.user_id) AS two_sided
  FROM edges e LEFT JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY friends DESC, user_id) AS INTEGER) AS rank, user_id, friends, two_sided
FROM d ORDER BY friends DESC, user_id LIMIT 10
