-- normalized_pair_requests: continues the cleaned-input CTEs.
SELECT r.request_id, r.user_lo, r.user_hi,
       p.user_a IS NOT NULL AS is_pair, coalesce(p.a_lists_b AND p.b_lists_a, false) AS two_sided,
       r.requested_at, r.received_at
FROM requests r LEFT JOIN pairs p ON p.user_a = r.user_lo AND p.user_b = r.user_hi
