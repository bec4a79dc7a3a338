-- report_pair_counts: continues the cleaned-input CTEs.
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS BIGINT) AS line_no,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || CAST(mutual_count AS VARCHAR) AS line
FROM mutual_counts ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
