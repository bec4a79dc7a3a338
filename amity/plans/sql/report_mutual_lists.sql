-- report_mutual_lists: continues the cleaned-input CTEs.
, lists AS (
  SELECT p.user_a, p.user_b, string_agg(CAST(m.friend_id AS VARCHAR) || ',', '' ORDER BY m.friend_id) AS ids
  FROM pairs p LEFT JOIN mutual m USING (user_a, user_b) GROUP BY 1, 2
), keyed AS (
  SELECT CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) AS k, coalesce(ids, '') AS ids FROM lists
)
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS line_no, k || chr(9) || ids AS line FROM keyed
