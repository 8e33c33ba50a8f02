-- Level by level: each frequent set is extended by every later hit of the pricings that hold it.
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT (mid, pricing_idx)) AS total FROM hit
),
holder AS (
    SELECT mid, pricing_idx, table_code, row_no,
        table_code || ':' || row_no AS hit_set, 1 AS set_size
    FROM hit
    QUALIFY 200 * count(*) OVER (PARTITION BY hit_set) >= greatest(200 * 20, (FROM baskets))
    UNION ALL
    SELECT mid, pricing_idx, hit.table_code, hit.row_no,
        hit_set || ',' || hit.table_code || ':' || hit.row_no AS larger, set_size + 1
    FROM holder JOIN hit USING (mid, pricing_idx)
    WHERE (hit.table_code, hit.row_no) > (holder.table_code, holder.row_no)
    QUALIFY 200 * count(*) OVER (PARTITION BY larger) >= greatest(200 * 20, (FROM baskets))
)
SELECT hit_set, set_size, count(*) AS pricings, count(*) / (FROM baskets) AS support
FROM holder
GROUP BY hit_set, set_size
