SELECT mid AS message_id,
    coalesce(sum(l.exitavailableseatcount), 0)::BIGINT AS exit_seats,
    coalesce(sum(l.regularavailableseatcount), 0)::BIGINT AS regular_seats
FROM msg LEFT JOIN leg USING (mid)
GROUP BY mid
