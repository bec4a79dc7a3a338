-- request_answers_as_of_day: continues the cleaned-input CTEs.
, dated AS (
  SELECT user_id, friend_id, min(CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS day
  FROM listed WHERE friend_id <> user_id GROUP BY 1, 2
), versions AS (
  SELECT *, CAST(regexp_extract(src_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day FROM pl_valid
), asked AS (
  SELECT r.request_id, CAST(r.requested_at AS DATE) AS day, user_lo, user_hi,
         a.day IS NOT NULL AS a_lists, b.day IS NOT NULL AS b_lists
  FROM requests r
  LEFT JOIN dated a ON a.user_id = user_lo AND a.friend_id = user_hi AND a.day <= CAST(r.requested_at AS DATE)
  LEFT JOIN dated b ON b.user_id = user_hi AND b.friend_id = user_lo AND b.day <= CAST(r.requested_at AS DATE)
), common AS (
  SELECT q.request_id, x.friend_id, arg_max(v, (v.src_file, v.line_no)) AS v
  FROM asked q
  JOIN dated x ON x.user_id = q.user_lo AND x.day <= q.day
  JOIN dated y ON y.user_id = q.user_hi AND y.friend_id = x.friend_id AND y.day <= q.day
  JOIN versions v ON v.user_id = x.friend_id AND v.day <= q.day
  WHERE a_lists AND b_lists
  GROUP BY 1, 2
), answers AS (
  SELECT request_id, list({'friend_id': friend_id, 'first_name': v.first_name, 'state': v.state} ORDER BY friend_id) AS friends
  FROM common GROUP BY 1
)
SELECT request_id, day, user_lo AS user_a, user_hi AS user_b, coalesce(friends, []) AS friends
FROM asked LEFT JOIN answers USING (request_id) WHERE a_lists OR b_lists
