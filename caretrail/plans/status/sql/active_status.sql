-- uses: statuses_28_day
SELECT
    accessfilepath, nid, hdd, provincia, distrito, designacao, revised_start, last_pickup,
    next_pickup, last_consult, next_consult, status, outcome
FROM statuses_28_day
WHERE eval_date = DATE '2019-12-21'
