-- unparseable_birth_dates: continues the cleaned-input CTEs.
, parts AS (
  SELECT d.user_id, d.dob, d.matched, d.m, d.d, d.y, a.born, a.age FROM dob_parts d JOIN ages a USING (user_id)
)
SELECT user_id, reason, dob, age FROM (
  SELECT user_id, dob, age,
         CASE WHEN NOT matched OR y = 0 THEN 'unparsed'
              WHEN m < 1 OR m > 12 OR d = 0 OR d > day(last_day(make_date(y, m, 1))) THEN 'rollover'
              WHEN born > DATE '2026-04-01' THEN 'future' END AS reason
  FROM parts
) WHERE reason IS NOT NULL
