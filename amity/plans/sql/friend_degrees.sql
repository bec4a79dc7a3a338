-- friend_degrees: continues the cleaned-input CTEs.
, ids AS (SELECT user_id FROM edges UNION SELECT friend_id FROM edges),
outd AS (SELECT user_id, count(*) AS d FROM edges GROUP BY 1),
ind AS (SELECT friend_id AS user_id, count(*) AS d FROM edges GROUP BY 1),
twod AS (SELECT e.user_id, count(*) AS d FROM edges e JOIN edges r ON r.user_id = e.friend_id AND r.friend_id = e.user_id GROUP BY 1)
SELECT i.user_id, coalesce(o.d, 0) AS out_degree, coalesce(n.d, 0) AS in_degree, coalesce(t.d, 0) AS two_sided_degree
FROM ids i LEFT JOIN outd o USING (user_id) LEFT JOIN ind n USING (user_id) LEFT JOIN twod t USING (user_id)
