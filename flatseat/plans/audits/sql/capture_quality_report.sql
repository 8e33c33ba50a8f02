-- messages: identified
WITH source AS (
    SELECT envelope_id AS mid, capture_file, transactionId IS NOT NULL AS sound FROM envelope
),
per_file AS (
    SELECT capture_file, count(*) FILTER (sound) AS messages, count(*) FILTER (NOT sound) AS rejected
    FROM source
    GROUP BY ALL
),
segment_counts AS (
    SELECT capture_file, count(*) AS segment_rows, count(*) FILTER (s.seatmaps IS NULL) AS no_seat_maps
    FROM source JOIN passenger_code USING (mid) JOIN segment USING (mid)
    GROUP BY ALL
),
row_key AS (
    SELECT capture_file, k.transactionId, k.passengerId, k.seg_idx, k.seg_seatMaps_idx,
        count(*) AS leg_rows,
        bool_or(k.mid IN (SELECT mid FROM mark WHERE t.pricingreferences IS NULL)) AS unpriced,
        bool_or(k.mid IN (SELECT mid FROM typed_mark)) AS seated,
        bool_or(c.mid IS NOT NULL) AS attributed
    FROM source
    JOIN leg_row AS k USING (mid)
    LEFT JOIN covered AS c
        ON c.mid = k.mid AND c.passengerId IS NOT DISTINCT FROM k.passengerId
        AND c.seg_idx = k.seg_idx AND c.seg_seatMaps_idx = k.seg_seatMaps_idx
    GROUP BY 1, 2, 3, 4, 5
),
key_counts AS (
    SELECT capture_file,
        sum(leg_rows)::BIGINT AS leg_rows,
        count(*) AS row_keys,
        count(*) FILTER (unpriced) AS unpriced_keys,
        count(*) FILTER (seated) AS seat_keys,
        count(*) FILTER (attributed) AS attribute_keys,
        count(passengerId) FILTER (seated AND attributed) AS joined_keys
    FROM row_key
    GROUP BY ALL
)
SELECT capture_file, coalesce(COLUMNS(* EXCLUDE (capture_file)), 0)
FROM per_file
LEFT JOIN segment_counts USING (capture_file)
LEFT JOIN key_counts USING (capture_file)
