-- state_friendship_matrix: continues the cleaned-input CTEs.
, s AS (SELECT user_id, lower(trim(state, ' ')) AS k FROM profiles)
SELECT least(sa.k, sb.k) AS state_a, greatest(sa.k, sb.k) AS state_b, count(*) AS pairs
FROM pairs p JOIN s sa ON sa.user_id = p.user_a JOIN s sb ON sb.user_id = p.user_b
WHERE p.a_lists_b AND p.b_lists_a GROUP BY 1, 2
