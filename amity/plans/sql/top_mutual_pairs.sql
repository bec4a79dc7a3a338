-- top_mutual_pairs: continues the cleaned-input CTEs.
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, mutual_count
FROM mutual_counts ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
