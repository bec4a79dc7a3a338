-- friend_age_summary: continues the cleaned-input CTEs.
SELECT e.user_id, count(*) AS aged_friends, min(a.age) AS min_age, max(a.age) AS max_age, avg(a.age) AS mean_age
FROM edges e JOIN ages a ON a.user_id = e.friend_id GROUP BY 1
