-- profile_addresses: continues the cleaned-input CTEs.
SELECT user_id, address, city, state FROM profiles
