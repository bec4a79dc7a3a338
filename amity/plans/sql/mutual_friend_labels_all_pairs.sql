-- mutual_friend_labels_all_pairs: continues the cleaned-input CTEs.
SELECT p.user_a, p.user_b,
       coalesce(list({'friend_id': m.friend_id, 'first_name': pr.first_name, 'state': pr.state} ORDER BY m.friend_id)
                FILTER (WHERE pr.user_id IS NOT NULL), []) AS friends
FROM pairs p LEFT JOIN mutual m USING (user_a, user_b) LEFT JOIN profiles pr ON pr.user_id = m.friend_id
GROUP BY 1, 2
