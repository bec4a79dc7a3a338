-- The latest line as of each day with a file, then the days on which the nine fields changed.
, dated AS (
  SELECT *, TRY_CAST(regexp_extract(src_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day FROM pl_valid
), days AS (
  SELECT DISTINCT user_id, day AS as_of FROM dated WHERE day IS NOT NULL
), profile_on_day AS (
  SELECT user_id, as_of, row(first_name, last_name, address, city, state, zipcode, country, username, dob) AS p, first_name, last_name, address, city, state, zipcode, country, username, dob
  FROM days JOIN dated USING (user_id)
  WHERE day <= as_of
  QUALIFY row_number() OVER (PARTITION BY user_id, as_of ORDER BY src_file DESC, line_no DESC) = 1
), compared AS (
  SELECT *, lag(p) OVER (PARTITION BY user_id ORDER BY as_of) AS before FROM profile_on_day
), changes AS (
  SELECT * FROM compared WHERE before IS NULL OR p <> before
)
SELECT user_id, as_of AS valid_from, lead(as_of) OVER (PARTITION BY user_id ORDER BY as_of) AS valid_to,
       first_name, last_name, address, city, state, zipcode, country, username, dob
FROM changes
