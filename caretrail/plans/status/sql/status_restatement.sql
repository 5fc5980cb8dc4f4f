-- uses: statuses_28_day
SELECT provincia,
    count(*) FILTER (was) AS active_early,
    count(*) FILTER (now) AS active_full,
    count(*) FILTER (now AND NOT was) AS gained,
    count(*) FILTER (was AND NOT now) AS withdrawn
FROM (
    SELECT accessfilepath, nid, provincia,
        bool_or(early AND status = 'Active') AS was, bool_or(NOT early AND status = 'Active') AS now
    FROM statuses_28_day
    WHERE eval_date = DATE '2019-09-21'
    GROUP BY ALL
)
GROUP BY provincia
