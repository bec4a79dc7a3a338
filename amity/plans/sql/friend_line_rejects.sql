-- friend_line_rejects: continues the cleaned-input CTEs.
, bad AS (
  SELECT src_file, line_no, list(piece ORDER BY pos) AS bad_tokens
  FROM fl_pieces WHERE NOT regexp_full_match(trim(piece, ' '), '[0-9]{1,18}')
  GROUP BY 1, 2
)
SELECT r.src_file, r.line_no,
       CASE WHEN r.n_fields <> 2 THEN 'fields' WHEN r.user_id IS NULL THEN 'user_id' ELSE 'friend_id' END AS reason,
       CASE WHEN r.n_fields = 2 AND r.user_id IS NOT NULL THEN b.bad_tokens ELSE []::VARCHAR[] END AS bad_tokens,
       r.line
FROM fl_parsed r LEFT JOIN bad b USING (src_file, line_no)
WHERE r.n_fields <> 2 OR r.user_id IS NULL OR b.bad_tokens IS NOT NULL
