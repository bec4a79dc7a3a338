-- friend_moves_feed: continues the cleaned-input CTEs.
, dated AS (
  SELECT user_id, friend_id, min(CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS day
  FROM listed WHERE friend_id <> user_id GROUP BY 1, 2
), versions AS (
  SELECT *, CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day FROM pl_valid
), days AS (
  SELECT d.user_id, d.day, arg_max(v, (v.src_file, v.line_no)) AS v
  FROM (SELECT DISTINCT user_id, day FROM versions) d JOIN versions v ON v.user_id = d.user_id AND v.day <= d.day
  GROUP BY 1, 2
), steps AS (
  SELECT user_id, day, v.city AS to_city, v.state AS to_state,
         lag(v.city) OVER w AS from_city, lag(v.state) OVER w AS from_state
  FROM days WINDOW w AS (PARTITION BY user_id ORDER BY day)
)
SELECT l.user_id, l.friend_id, s.day, from_city, from_state, to_city, to_state
FROM steps s JOIN dated l ON l.friend_id = s.user_id AND l.day <= s.day
WHERE lower(trim(from_city, ' ')) <> lower(trim(to_city, ' ')) OR lower(trim(from_state, ' ')) <> lower(trim(to_state, ' '))
