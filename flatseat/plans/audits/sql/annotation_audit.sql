WITH sister AS (
    SELECT *,
        regexp_extract(n.name, '(?s)^__rule_lookup_(id|row|ver)_(.*)$', ['kind', 'code']) AS part
    FROM annotation
),
counted AS (
    SELECT mid, pricing_idx, service_idx, part.code AS table_code,
        (count(*) FILTER (part.kind = 'id'))::INT AS id_count,
        (count(*) FILTER (part.kind = 'row'))::INT AS row_count,
        (count(*) FILTER (part.kind = 'ver'))::INT AS ver_count,
        first(n.values) FILTER (part.kind = 'row') AS texts
    FROM sister
    WHERE part.kind <> ''
    GROUP BY ALL
)
SELECT mid AS message_id, pricing_idx, service_idx, table_code,
    CASE
        WHEN 0 IN (id_count, row_count, ver_count) THEN 'incomplete'
        WHEN id_count + row_count + ver_count > 3 THEN 'repeated'
        WHEN len(texts) IS DISTINCT FROM 1 THEN 'value_count'
        WHEN try_cast(regexp_extract(texts[1], '^ *([+-]?[0-9]+) *$', 1) AS INT) IS NULL
            THEN 'not_integer'
    END AS problem,
    id_count, row_count, ver_count
FROM counted
WHERE problem IS NOT NULL
