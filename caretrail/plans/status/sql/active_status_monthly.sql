-- uses: statuses_30_day
SELECT
    eval_date, accessfilepath, nid, hdd, provincia, distrito, designacao, datainiciotarv,
    last_pickup, next_pickup, last_consult, next_consult, status, outcome
FROM statuses_30_day
WHERE eval_date <= DATE '2019-06-21'
