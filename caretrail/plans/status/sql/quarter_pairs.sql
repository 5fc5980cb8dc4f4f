-- Each card's rows at the start (a) and at the end (b) of a quarter.
-- uses: quarter_status_dedup
SELECT a.eval_date AS start_date, a, b
FROM quarter_status_dedup a
JOIN quarter_status_dedup b ON a.nid = b.nid AND b.eval_date = a.eval_date + INTERVAL 3 MONTH
