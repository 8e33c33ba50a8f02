-- Holds for payloads without lists of lists, or objects under a field of mixed kinds.
WITH RECURSIVE node AS (
    SELECT envelope_id, replace(key, '.', '-') AS field_path, false AS in_list, value
    FROM envelope, json_each(doc)
    UNION ALL
    SELECT envelope_id,
        CASE WHEN json_type(node.value) = 'ARRAY' THEN field_path ELSE field_path || '/' || key END,
        json_type(node.value) = 'ARRAY',
        child.value
    FROM node, json_each(node.value) AS child
    WHERE json_type(node.value) IN ('ARRAY', 'OBJECT')
),
seen AS (
    SELECT envelope_id, field_path, in_list,
        CASE json_type(value)
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
        END AS kind
    FROM node
),
merged AS (
    SELECT field_path, in_list, count(DISTINCT envelope_id) FILTER (kind IS NOT NULL) AS bodies,
        CASE
            WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
        END AS kind
    FROM seen
    GROUP BY ALL
)
SELECT field_path,
    CASE WHEN own.kind = 'array' THEN 'array<' || coalesce(element.kind, 'string') || '>'
        ELSE own.kind END AS field_type,
    own.bodies
FROM (FROM merged WHERE NOT in_list) AS own
LEFT JOIN (FROM merged WHERE in_list) AS element USING (field_path)
