-- messages: first_captured
WITH loaded AS (
    SELECT mid, CASE WHEN seen_at < DATE '2025-03-29' THEN 1 ELSE 2 END AS load_no FROM msg
),
load_size AS (
    SELECT load_no, sum(len(codes))::BIGINT AS stored
    FROM covered JOIN loaded USING (mid)
    GROUP BY ALL
),
cell AS (
    SELECT mid, passengerId, seg_idx, seg_seatMaps_idx, 'osm_' || attribute_key AS column_name,
        CASE WHEN count(attribute_value) > 0 THEN max(len(codes)) ELSE 0 END AS filled
    FROM candidate
    WHERE loosely AND attribute_key IS NOT NULL
    GROUP BY ALL
),
load_column AS (
    SELECT load_no, column_name, sum(filled)::BIGINT AS filled
    FROM cell JOIN loaded USING (mid)
    GROUP BY ALL
)
SELECT load_no, column_name, coalesce(filled, 0) AS rows_filled,
    coalesce(stored - filled, 0) AS rows_empty,
    CASE WHEN filled IS NULL THEN stored ELSE 0 END AS rows_null
FROM (
    SELECT *, unnest((SELECT list(DISTINCT column_name) FROM load_column)) AS column_name
    FROM load_size
)
LEFT JOIN load_column USING (load_no, column_name)
