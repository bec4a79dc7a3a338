-- clean_adjacency: continues the cleaned-input CTEs.
SELECT user_id, friends FROM adjacency
