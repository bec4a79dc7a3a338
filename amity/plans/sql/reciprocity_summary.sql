-- reciprocity_summary: continues the cleaned-input CTEs.
SELECT (SELECT count(*) FROM adjacency) AS users,
       (SELECT count(*) FROM edges) AS listings,
       (SELECT count(*) FROM pairs) AS pairs,
       (SELECT count(*) FROM pairs WHERE a_lists_b AND b_lists_a) AS two_sided_pairs,
       (SELECT count(*) FROM pairs WHERE NOT (a_lists_b AND b_lists_a)) AS one_sided_pairs,
       CASE WHEN (SELECT count(*) FROM edges) = 0 THEN 0.0
            ELSE 2.0 * (SELECT count(*) FROM pairs WHERE a_lists_b AND b_lists_a) / (SELECT count(*) FROM edges) END AS reciprocity
