-- friendship_closure_per_day: continues the cleaned-input CTEs.
, dated AS (
  SELECT user_id, friend_id, min(CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS day
  FROM listed WHERE friend_id <> user_id GROUP BY 1, 2
), friends AS (
  SELECT x.user_id AS u, x.friend_id AS v, greatest(x.day, y.day) AS day
  FROM dated x JOIN dated y ON y.user_id = x.friend_id AND y.friend_id = x.user_id
), earlier AS (
  SELECT p.u, p.v, p.day, count(b.v) AS common
  FROM friends p
  LEFT JOIN friends a ON a.u = p.u AND a.day < p.day
  LEFT JOIN friends b ON b.u = p.v AND b.v = a.v AND b.day < p.day
  WHERE p.u < p.v GROUP BY 1, 2, 3
)
SELECT day, count(*) AS new_pairs, count(*) FILTER (common > 0) AS closing_pairs, sum(common)::BIGINT AS common_friends
FROM earlier GROUP BY 1
