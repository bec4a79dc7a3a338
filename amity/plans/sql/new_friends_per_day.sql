-- new_friends_per_day: continues the cleaned-input CTEs.
, dated AS (
  SELECT user_id, friend_id, CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day
  FROM listed WHERE friend_id <> user_id
), first AS (SELECT user_id, friend_id, min(day) AS day FROM dated GROUP BY 1, 2)
SELECT day, count(*) AS new_listings, count(DISTINCT user_id) AS users_gaining FROM first GROUP BY 1
