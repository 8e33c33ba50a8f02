SELECT table_code, row_no, count(*) AS approx_pricings, (SELECT count(*) FROM hit) AS total_hits
FROM hit
GROUP BY table_code, row_no
HAVING 100 * count(*) >= (SELECT count(*) FROM hit)
