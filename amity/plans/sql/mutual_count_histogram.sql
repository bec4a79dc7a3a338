-- mutual_count_histogram: continues the cleaned-input CTEs.
SELECT mutual_count, count(*) AS pairs FROM mutual_counts GROUP BY 1
