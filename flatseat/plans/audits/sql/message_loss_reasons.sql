SELECT mid AS message_id, transactionId,
    CASE
        WHEN transactionId IS NULL THEN 'no_transaction_id'
        WHEN mid NOT IN (SELECT mid FROM passenger_code WHERE passengerId IS NOT NULL)
            THEN 'no_passenger'
        WHEN mid NOT IN (SELECT mid FROM segment) THEN 'no_segment'
        WHEN mid NOT IN (SELECT mid FROM leg) THEN 'no_leg'
        WHEN mid NOT IN (SELECT mid FROM covered WHERE passengerId IS NOT NULL) THEN 'no_attribute'
        WHEN mid NOT IN (SELECT mid FROM typed_mark) THEN 'no_seats'
        WHEN mid NOT IN (SELECT mid FROM pricing) THEN 'no_pricing'
        WHEN mid NOT IN (SELECT mid FROM selected) THEN 'no_annotation'
        ELSE 'kept'
    END AS outcome,
    coalesce(produced, 0) AS flat_rows
FROM header LEFT JOIN (SELECT mid, count(*) AS produced FROM offer_row GROUP BY mid) USING (mid)
