-- mutual_friend_counts: continues the cleaned-input CTEs.
SELECT user_a, user_b, mutual_count FROM mutual_counts
