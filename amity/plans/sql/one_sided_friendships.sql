-- one_sided_friendships: continues the cleaned-input CTEs.
SELECT e.user_id AS lister, e.friend_id AS listed,
       e.friend_id IN (SELECT user_id FROM adjacency) AS listed_has_line
FROM edges e LEFT JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
WHERE r.user_id IS NULL
