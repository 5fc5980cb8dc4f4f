-- The series that the demand forecast covers, with what was handed out in each of its months.
-- uses: patients, pickups
WITH dispensed AS (
    SELECT * FROM pickups JOIN patients USING (accessfilepath, nid) WHERE dias BETWEEN 1 AND 187
), series AS (
    SELECT DISTINCT provincia, codregime,
        unnest([DATE '2019-10-01', DATE '2019-11-01', DATE '2019-12-01']) AS month_start
    FROM dispensed
    WHERE datatarv BETWEEN DATE '2018-10-01' AND DATE '2019-09-30'
)
SELECT s.provincia, s.codregime, month_start, coalesce(sum(dias), 0)::BIGINT AS actual_days
FROM series s
LEFT JOIN dispensed d
    ON d.provincia IS NOT DISTINCT FROM s.provincia AND d.codregime IS NOT DISTINCT FROM s.codregime
    AND date_trunc('month', datatarv) = month_start
GROUP BY ALL
