-- Cleaning rules for the three raw line tables, in DuckDB SQL.
-- Every DuckDB statement of a query starts with these common table expressions; the
-- query's own file continues the WITH clause or starts its final SELECT.
WITH fl_body AS (
  SELECT src_file, line_no, line, file_time,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM (SELECT DISTINCT src_file, line_no, line, file_time FROM friend_lines)
), fl_split AS (
  SELECT *, regexp_replace(body, '\t+$', '') AS stripped FROM fl_body
), fl_fields AS (
  SELECT src_file, line_no, line, file_time,
         CASE WHEN body = '' THEN 1 WHEN stripped = '' THEN 0
              ELSE len(string_split(stripped, chr(9))) END AS n_fields,
         string_split(stripped, chr(9)) AS f
  FROM fl_split
), fl_parsed AS (
  SELECT src_file, line_no, line, file_time, n_fields,
         CASE WHEN n_fields = 2 AND regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
              THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
         CASE WHEN n_fields = 2 AND regexp_replace(f[2], ',+$', '') <> ''
              THEN string_split(regexp_replace(f[2], ',+$', ''), ',')
              ELSE []::VARCHAR[] END AS pieces
  FROM fl_fields
), fl_pieces AS (
  SELECT src_file, line_no, file_time, user_id, p.piece, p.pos
  FROM fl_parsed, unnest(pieces) WITH ORDINALITY AS p(piece, pos)
  WHERE user_id IS NOT NULL
), listed AS (
  SELECT src_file, line_no, file_time, user_id, TRY_CAST(trim(piece, ' ') AS BIGINT) AS friend_id
  FROM fl_pieces
  WHERE regexp_full_match(trim(piece, ' '), '[0-9]{1,18}')
), edges AS (
  SELECT DISTINCT user_id, friend_id FROM listed WHERE friend_id <> user_id
), adjacency AS (
  SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id
), pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         bool_or(user_id < friend_id) AS a_lists_b, bool_or(user_id > friend_id) AS b_lists_a
  FROM edges GROUP BY 1, 2
), mutual AS (
  SELECT p.user_a, p.user_b, x.friend_id
  FROM pairs p
  JOIN edges x ON x.user_id = p.user_a
  JOIN edges y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  WHERE p.a_lists_b AND p.b_lists_a
), mutual_counts AS (
  SELECT p.user_a, p.user_b, count(m.friend_id) AS mutual_count
  FROM pairs p LEFT JOIN mutual m USING (user_a, user_b)
  GROUP BY 1, 2
), pl_body AS (
  SELECT src_file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM (SELECT DISTINCT src_file, line_no, line FROM profile_lines)
), pl_fields AS (
  SELECT src_file, line_no, line,
         CASE WHEN body = '' THEN 1 WHEN regexp_replace(body, ',+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(body, ',+$', ''), ',')) END AS n_fields,
         string_split(regexp_replace(body, ',+$', ''), ',') AS f
  FROM pl_body
), pl_valid AS (
  SELECT src_file, line_no, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS user_id,
         f[2] AS first_name, f[3] AS last_name, f[4] AS address, f[5] AS city, f[6] AS state,
         f[7] AS zipcode, f[8] AS country, f[9] AS username, f[10] AS dob
  FROM pl_fields
  WHERE n_fields = 10 AND regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
), profiles AS (
  SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, dob
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) AS rn
    FROM pl_valid
  ) WHERE rn = 1
), dob_parts AS (
  SELECT user_id, dob,
         regexp_matches(dob, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}') AS matched,
         CAST(NULLIF(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})', 1), '') AS INTEGER) AS m,
         CAST(NULLIF(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})', 2), '') AS INTEGER) AS d,
         CAST(NULLIF(regexp_extract(dob, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})', 3), '') AS INTEGER) AS y
  FROM profiles
), ages AS (
  SELECT user_id, born,
         CASE WHEN born IS NULL THEN 0
              ELSE CAST(trunc(date_diff('day', born, DATE '2026-04-01') / 365) AS BIGINT) END AS age
  FROM (
    SELECT user_id,
           CASE WHEN matched AND y > 0
                THEN CAST(make_date(y, 1, 1) + to_months(m - 1) AS DATE) + (d - 1) END AS born
    FROM dob_parts
  )
), requests AS (
  SELECT DISTINCT request_id, least(user_a, user_b) AS user_lo, greatest(user_a, user_b) AS user_hi,
         requested_at, received_at
  FROM pair_requests
  WHERE user_a IS NOT NULL AND user_b IS NOT NULL AND user_a <> user_b
)
