-- mutual_friends_all_pairs: continues the cleaned-input CTEs.
SELECT p.user_a, p.user_b,
       coalesce(list(m.friend_id ORDER BY m.friend_id) FILTER (WHERE m.friend_id IS NOT NULL), []::BIGINT[]) AS mutual_friends
FROM pairs p LEFT JOIN mutual m USING (user_a, user_b) GROUP BY 1, 2
