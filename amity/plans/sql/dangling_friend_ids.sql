-- dangling_friend_ids: continues the cleaned-input CTEs.
SELECT e.friend_id AS user_id, count(*) AS listed_by,
       bool_or(p.user_id IS NOT NULL) AS has_profile
FROM edges e LEFT JOIN profiles p ON p.user_id = e.friend_id
WHERE e.friend_id NOT IN (SELECT user_id FROM adjacency)
GROUP BY 1
