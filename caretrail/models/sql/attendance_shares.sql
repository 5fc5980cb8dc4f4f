-- The values on which patients are segmented.
-- uses: pickup_delays
SELECT accessfilepath, nid,
    count(*) FILTER (delay > 5) / count(*) AS late_share,
    count(*) FILTER (delay > 28) / count(*) AS gap_share,
    count(*) FILTER (dias >= 83) / count(*) AS long_share
FROM pickup_delays
WHERE datatarv <= DATE '2019-12-21'
GROUP BY ALL
HAVING count(*) >= 7
