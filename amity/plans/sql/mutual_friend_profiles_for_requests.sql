-- mutual_friend_profiles_for_requests: continues the cleaned-input CTEs.
, labelled AS (
  SELECT p.user_a, p.user_b,
         coalesce(list({'friend_id': m.friend_id, 'first_name': pr.first_name, 'state': pr.state} ORDER BY m.friend_id)
                  FILTER (WHERE pr.user_id IS NOT NULL), []) AS friends
  FROM pairs p JOIN (SELECT DISTINCT user_lo AS user_a, user_hi AS user_b FROM requests) USING (user_a, user_b)
  LEFT JOIN mutual m USING (user_a, user_b) LEFT JOIN profiles pr ON pr.user_id = m.friend_id
  GROUP BY 1, 2
)
SELECT r.request_id, l.user_a, l.user_b, l.friends
FROM requests r JOIN labelled l ON l.user_a = r.user_lo AND l.user_b = r.user_hi
