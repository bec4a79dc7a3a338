-- profile_version_counts: continues the cleaned-input CTEs.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) AS rn FROM pl_valid
)
SELECT user_id,
       count(DISTINCT [first_name, last_name, address, city, state, zipcode, country, username, dob]) AS versions,
       count(DISTINCT (src_file, line_no)) AS lines,
       max(CASE WHEN rn = 1 THEN src_file END) AS current_file,
       max(CASE WHEN rn = 1 THEN line_no END) AS current_line_no
FROM ranked GROUP BY user_id
