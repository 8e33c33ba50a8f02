WITH name_list AS (
    SELECT mid, pricing_idx, label AS annotation_name, n.values AS texts,
        row_number() OVER (PARTITION BY mid, pricing_idx ORDER BY service_idx, annotation_idx)
            AS place
    FROM selected
),
value_list AS (
    SELECT mid, pricing_idx, annotation_value, owner,
        row_number() OVER (PARTITION BY mid, pricing_idx ORDER BY owner, value_no) AS place
    FROM (
        SELECT mid, pricing_idx, place AS owner,
            generate_subscripts(texts, 1) AS value_no, unnest(texts) AS annotation_value
        FROM name_list
    )
)
SELECT mid AS message_id, pricing_idx, (place - 1)::INT AS pair_idx,
    annotation_name, annotation_value, coalesce(owner = place, false) AS aligned
FROM name_list FULL JOIN value_list USING (mid, pricing_idx, place)
