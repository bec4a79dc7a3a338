-- adjacency_text_export: continues the cleaned-input CTEs.
SELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || array_to_string(friends, ',') AS line FROM adjacency
