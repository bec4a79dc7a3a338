-- top_users_by_youngest_friend_per_state: continues the cleaned-input CTEs.
, m AS (
  SELECT e.user_id, min(a.age) AS min_friend_age FROM edges e JOIN ages a ON a.user_id = e.friend_id GROUP BY 1
), keyed AS (
  SELECT lower(trim(p.state, ' ')) AS state_key, m.user_id, m.min_friend_age FROM m JOIN profiles p USING (user_id)
)
SELECT state_key, rank, user_id, min_friend_age FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state_key ORDER BY min_friend_age DESC, user_id) AS INTEGER) AS rank FROM keyed
) WHERE rank <= 10
