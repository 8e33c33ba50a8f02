WITH fired AS (
    SELECT table_code, row_no, mid, transaction_id, seen_at FROM hit JOIN msg USING (mid)
)
SELECT table_code, row_no,
    CASE WHEN count(listed) = 0 THEN 'unlisted' WHEN count(mid) = 0 THEN 'unused'
        ELSE 'used' END AS status,
    count(mid) AS pricings, count(DISTINCT transaction_id) AS transactions,
    count(*) FILTER (seen_at::DATE < valid_from OR seen_at::DATE > valid_to) AS out_of_date,
    min(seen_at) AS first_hit, max(seen_at) AS last_hit
FROM fired FULL JOIN (SELECT *, true AS listed FROM catalog_rows) USING (table_code, row_no)
GROUP BY ALL
