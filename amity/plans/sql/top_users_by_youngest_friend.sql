-- top_users_by_youngest_friend: continues the cleaned-input CTEs.
, m AS (
  SELECT e.user_id, min(a.age) AS min_friend_age FROM edges e JOIN ages a ON a.user_id = e.friend_id GROUP BY 1
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY min_friend_age DESC, user_id) AS INTEGER) AS rank, user_id, min_friend_age
  FROM m ORDER BY min_friend_age DESC, user_id LIMIT 10
)
SELECT t.rank, t.user_id, p.address, p.city, p.state, t.min_friend_age
FROM top t LEFT JOIN profiles p USING (user_id)
