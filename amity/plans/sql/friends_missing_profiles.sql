-- friends_missing_profiles: continues the cleaned-input CTEs.
SELECT friend_id AS user_id, count(*) AS listed_by FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM profiles) GROUP BY 1
