-- uses: statuses_recent_visit
SELECT
    eval_date, accessfilepath, nid, hdd, provincia, distrito, designacao, last_pickup, next_pickup,
    last_consult, CASE WHEN codproveniencia = 'PTV' AND idade >= 14 THEN 1 END AS pregnant,
    status, outcome, coalesce(datasaidatarv > eval_date, false) AS exit_after
FROM statuses_recent_visit
WHERE eval_date BETWEEN '2018-10-21' AND '2019-06-21' AND datainiciotarv >= DATE '2012-01-01'
