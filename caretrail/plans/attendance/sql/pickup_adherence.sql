-- uses: pickups
WITH last_seven AS (
    SELECT * FROM pickups
    QUALIFY row_number() OVER (
        PARTITION BY accessfilepath, nid
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ) <= 7
), delays AS (
    SELECT *, datatarv - lag(dataproxima) OVER (
        PARTITION BY accessfilepath, nid ORDER BY datatarv, dataproxima NULLS FIRST, idtarv
    ) AS delay
    FROM last_seven
)
SELECT accessfilepath, nid,
    count(delay)::INT AS n_delays,
    (count(*) FILTER (delay <= 5))::INT AS n_on_time,
    CASE WHEN n_delays = 0 THEN NULL WHEN n_on_time = 6 THEN 'aderiu' ELSE 'nao aderiu' END
        AS adherence
FROM delays
GROUP BY accessfilepath, nid
