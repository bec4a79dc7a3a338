-- most_requested_pairs: continues the cleaned-input CTEs.
, c AS (
  SELECT r.user_lo, r.user_hi, count(*) AS requests, bool_or(p.user_a IS NOT NULL) AS is_pair
  FROM requests r LEFT JOIN pairs p ON p.user_a = r.user_lo AND p.user_b = r.user_hi GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_lo, user_hi) AS INTEGER) AS rank, user_lo, user_hi, requests, is_pair
FROM c ORDER BY requests DESC, user_lo, user_hi LIMIT 10
