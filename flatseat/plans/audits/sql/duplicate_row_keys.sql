SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, count(*) AS leg_rows,
    count(DISTINCT mid) AS messages, count(DISTINCT ptcs) AS codes,
    sum(coalesce(marks, 0))::BIGINT AS summed_marks, arg_min(coalesce(marks, 0), mid) AS first_marks
FROM leg_row LEFT JOIN (SELECT mid, count(*) AS marks FROM typed_mark GROUP BY mid) USING (mid)
GROUP BY ALL
HAVING count(*) > 1
