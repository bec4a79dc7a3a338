-- profile_line_rejects: continues the cleaned-input CTEs.
SELECT DISTINCT src_file, line_no,
       CASE WHEN n_fields <> 10 THEN 'fields' ELSE 'user_id' END AS reason,
       CAST(n_fields AS INTEGER) AS n_fields, line
FROM pl_fields
WHERE NOT (n_fields = 10 AND regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}'))
