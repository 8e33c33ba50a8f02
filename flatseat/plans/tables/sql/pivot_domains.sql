WITH found AS (
    SELECT 'attribute' AS kind, attribute_key AS name, 'osm_' || attribute_key AS column_name, mid
    FROM candidate
    WHERE loosely AND attribute_key IS NOT NULL
    UNION
    SELECT 'seat_type', seat_type, seat_type || '_count', mid
    FROM typed_mark SEMI JOIN leg_row USING (mid)
)
SELECT kind, name, column_name, count(*) AS messages,
    1 < count(*) OVER (
        PARTITION BY
            translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS clashes
FROM found
GROUP BY kind, name, column_name
