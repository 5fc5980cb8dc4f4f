-- uses: three_month_eligibility, statuses_28_day, pickups
WITH last_pickups AS (
    SELECT accessfilepath, nid, dias FROM pickups WHERE datatarv <= DATE '2019-09-21'
    QUALIFY row_number() OVER (
        PARTITION BY accessfilepath, nid
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ) = 1
)
SELECT s.provincia, s.distrito, count(*) AS n_active,
    count(*) FILTER (eligibility = 'Elegible') AS n_eligible,
    count(*) FILTER (dias >= 83 AND eligibility = 'Elegible') AS long_and_eligible,
    count(*) FILTER (dias >= 83 AND eligibility = ' Not Elegible') AS long_not_eligible,
    count(*) FILTER (dias >= 83 AND eligibility IS NULL) AS long_not_assessed,
    long_and_eligible / nullif(n_eligible, 0) AS uptake
FROM statuses_28_day s
JOIN last_pickups USING (accessfilepath, nid)
LEFT JOIN three_month_eligibility USING (accessfilepath, nid)
WHERE eval_date = DATE '2019-09-21' AND NOT early AND status = 'Active'
GROUP BY s.provincia, s.distrito
