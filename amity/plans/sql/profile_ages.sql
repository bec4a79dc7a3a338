-- profile_ages: continues the cleaned-input CTEs.
SELECT user_id, born, age FROM ages
