-- degree_histogram: continues the cleaned-input CTEs.
SELECT degree, count(*) AS users FROM (SELECT user_id, count(*) AS degree FROM edges GROUP BY 1) GROUP BY 1
