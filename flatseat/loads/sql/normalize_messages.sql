WITH table_row (table_name, mid) AS (
    SELECT 'messages', mid FROM msg
    UNION ALL SELECT 'passengers', mid FROM passenger
    UNION ALL SELECT 'segments', mid FROM segment
    UNION ALL SELECT 'legs', mid FROM leg
    UNION ALL SELECT 'attributes', mid FROM attribute
    UNION ALL SELECT 'seats', mid FROM seat
    UNION ALL SELECT 'pricings', mid FROM pricing
    UNION ALL SELECT 'services', mid FROM service
    UNION ALL SELECT 'taxes', mid FROM tax
    UNION ALL SELECT 'annotations', mid FROM annotation
)
SELECT table_name, seen_at::DATE AS day, count(*) AS row_count, count(DISTINCT mid) AS messages
FROM table_row JOIN msg USING (mid)
GROUP BY ALL
