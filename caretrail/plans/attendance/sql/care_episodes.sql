-- uses: pickups
WITH covers AS (
    SELECT accessfilepath, nid, datatarv AS first_day,
        IF(dataproxima IS NULL OR dataproxima < datatarv, datatarv + 30, dataproxima) + 28
            AS last_day
    FROM pickups WHERE datatarv <= DATE '2019-12-21'
), starts AS (
    SELECT DISTINCT accessfilepath, nid, first_day AS episode_start
    FROM covers c
    WHERE NOT EXISTS (
        FROM covers earlier
        WHERE earlier.accessfilepath = c.accessfilepath AND earlier.nid = c.nid
            AND earlier.first_day < c.first_day AND earlier.last_day >= c.first_day
    )
)
SELECT c.accessfilepath, c.nid,
    (row_number() OVER (PARTITION BY c.accessfilepath, c.nid ORDER BY episode_start))::INT
        AS episode_no,
    episode_start, max(last_day) AS episode_end, count(DISTINCT first_day) AS n_pickup_days,
    episode_end < DATE '2019-12-21' AS interrupted
FROM covers c
ASOF JOIN starts s
    ON c.accessfilepath = s.accessfilepath AND c.nid = s.nid AND first_day >= episode_start
GROUP BY c.accessfilepath, c.nid, episode_start
