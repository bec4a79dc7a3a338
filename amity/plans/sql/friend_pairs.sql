-- friend_pairs: continues the cleaned-input CTEs.
SELECT user_a, user_b, a_lists_b, b_lists_a FROM pairs
