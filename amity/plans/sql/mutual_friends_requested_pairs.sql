-- mutual_friends_requested_pairs: continues the cleaned-input CTEs.
, asked AS (SELECT DISTINCT user_lo AS user_a, user_hi AS user_b FROM requests)
SELECT p.user_a, p.user_b,
       coalesce(list(m.friend_id ORDER BY m.friend_id) FILTER (WHERE m.friend_id IS NOT NULL), []::BIGINT[]) AS mutual_friends
FROM pairs p JOIN asked USING (user_a, user_b) LEFT JOIN mutual m USING (user_a, user_b) GROUP BY 1, 2
