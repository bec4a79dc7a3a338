-- best_friend_per_user: continues the cleaned-input CTEs.
, sides AS (
  SELECT user_a AS user_id, user_b AS other, mutual_count FROM mutual_counts
  UNION ALL SELECT user_b, user_a, mutual_count FROM mutual_counts
)
SELECT user_id, other AS best_friend_id, mutual_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, other) AS rn FROM sides
) WHERE rn = 1
