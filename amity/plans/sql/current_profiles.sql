-- current_profiles: continues the cleaned-input CTEs.
SELECT * FROM profiles
