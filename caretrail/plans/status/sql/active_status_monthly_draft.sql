-- uses: statuses_30_day
SELECT
    eval_date, accessfilepath, nid, hdd, provincia, distrito, designacao, datainiciotarv,
    last_pickup, next_pickup, last_consult, next_consult, status, draft_outcome AS outcome
FROM statuses_30_day
WHERE eval_date IN ('2018-10-21', '2018-11-21', '2019-05-21', '2019-06-21')
