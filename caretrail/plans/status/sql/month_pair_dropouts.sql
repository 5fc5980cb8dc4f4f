-- uses: active_status_monthly
SELECT
    b.eval_date, accessfilepath, nid, b.hdd, b.provincia, a.status AS prior_status, b.status,
    a.outcome AS prior_outcome, b.outcome,
    IF(a.status = 'Active' AND b.status = 'Not Active', 'Dropped Out', b.status) AS movement,
    IF(a.datainiciotarv < a.eval_date, date_diff('month', a.datainiciotarv, a.eval_date), NULL)::INT
        AS prior_months_on_art,
    IF(b.datainiciotarv < b.eval_date, date_diff('month', b.datainiciotarv, b.eval_date), NULL)::INT
        AS months_on_art
FROM active_status_monthly a
JOIN active_status_monthly b USING (accessfilepath, nid)
WHERE b.eval_date = a.eval_date + INTERVAL 1 MONTH
