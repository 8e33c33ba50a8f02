SELECT count(*) AS row_count
FROM leg_row
