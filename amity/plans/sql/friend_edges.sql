-- friend_edges: continues the cleaned-input CTEs.
SELECT e.user_id, e.friend_id, (r.user_id IS NOT NULL) AS reciprocated
FROM edges e LEFT JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
