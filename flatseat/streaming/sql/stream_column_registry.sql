WITH held AS (
    SELECT mid, 'attribute' AS kind, attribute_key AS name FROM attribute WHERE name IS NOT NULL
    UNION SELECT mid, 'seat_type', seat_type FROM typed_mark
)
SELECT kind, name, count(*) AS messages, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM held JOIN msg USING (mid)
GROUP BY ALL
