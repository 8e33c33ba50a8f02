WITH volume AS (
    SELECT sales_city AS salesCity, merchandising_pos AS merchandisingPos, seen_at::DATE AS day,
        transaction_id, coalesce(offers, 0) AS offers,
        mid NOT IN (SELECT mid FROM pricing) AS silent
    FROM msg
    LEFT JOIN (
        SELECT mid, count(*) AS offers
        FROM passenger JOIN leg USING (mid) JOIN pricing USING (mid)
        GROUP BY mid
    ) USING (mid)
)
SELECT (3 - grouping(salesCity) - grouping(merchandisingPos) - grouping(day))::INT AS level,
    salesCity, merchandisingPos, day, count(*) AS messages,
    count(DISTINCT transaction_id) AS transactions, coalesce(sum(offers), 0)::BIGINT AS offers,
    count(*) FILTER (silent) AS unanswered
FROM volume
GROUP BY ROLLUP (salesCity, merchandisingPos, day)
