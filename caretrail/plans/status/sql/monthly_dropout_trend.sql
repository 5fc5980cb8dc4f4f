-- uses: month_pair_dropouts, patients
SELECT eval_date, m.provincia,
    count(*) FILTER (prior_status = 'Active') AS active_before,
    count(*) FILTER (status = 'Active') AS active_now,
    count(*) FILTER (movement = 'Dropped Out') AS dropped,
    count(*) FILTER (
        status = 'Active' AND prior_status <> 'Active'
        AND datainiciotarv > eval_date - INTERVAL 1 MONTH
    ) AS started,
    active_now - active_before + dropped - started AS returned,
    dropped / nullif(active_before, 0) AS dropout_rate
FROM month_pair_dropouts m
JOIN patients USING (accessfilepath, nid)
GROUP BY eval_date, m.provincia
