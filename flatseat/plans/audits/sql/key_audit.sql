WITH per_key (key_name, has_null, copies) AS (
    SELECT 'row_key', transactionId || passengerId IS NULL, count(*)
    FROM leg_row GROUP BY transactionId, passengerId, seg_idx, seg_seatMaps_idx
    UNION ALL
    SELECT 'with_code', transactionId || passengerId || ptcs IS NULL, count(*)
    FROM leg_row GROUP BY transactionId, passengerId, seg_idx, seg_seatMaps_idx, ptcs
    UNION ALL
    SELECT 'with_code_and_message', transactionId || passengerId || ptcs IS NULL, count(*)
    FROM leg_row GROUP BY transactionId, passengerId, seg_idx, seg_seatMaps_idx, ptcs, mid
)
SELECT key_name, coalesce(sum(copies), 0)::BIGINT AS leg_rows, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    coalesce(max(copies), 0) AS max_rows
FROM (SELECT unnest(['row_key', 'with_code', 'with_code_and_message']) AS key_name)
LEFT JOIN per_key USING (key_name)
GROUP BY key_name
