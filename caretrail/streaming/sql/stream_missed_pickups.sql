-- uses: pickup_delays
SELECT *, (coalesce(return_date, DATE '2019-12-21') - due_date)::INT AS days_overdue
FROM (
    SELECT accessfilepath, nid, datatarv AS pickup_date,
        coalesce(dataproxima, datatarv + 30) AS due_date,
        lead(datatarv) OVER (PARTITION BY accessfilepath, nid ORDER BY datatarv) AS return_date
    FROM pickup_delays
    WHERE datatarv <= DATE '2019-12-21'
)
WHERE due_date + 28 < coalesce(return_date, DATE '2019-12-21')
