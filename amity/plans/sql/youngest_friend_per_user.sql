-- youngest_friend_per_user: continues the cleaned-input CTEs.
SELECT user_id, friend_id, age FROM (
  SELECT e.user_id, e.friend_id, a.age, row_number() OVER (PARTITION BY e.user_id ORDER BY a.age, e.friend_id) AS rn
  FROM edges e JOIN ages a ON a.user_id = e.friend_id
) WHERE rn = 1
