-- profile_labels: continues the cleaned-input CTEs.
SELECT user_id, first_name || ':' || state AS label FROM profiles
