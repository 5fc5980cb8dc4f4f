-- uses: care_episodes
WITH interruptions AS (
    SELECT e.episode_end + 1 AS lapsed_on, strftime(lapsed_on, '%m-%d') AS day_of_year,
        e.episode_no, e.n_pickup_days, later.episode_start - lapsed_on AS days_away
    FROM care_episodes e
    LEFT JOIN care_episodes later
        ON later.accessfilepath = e.accessfilepath AND later.nid = e.nid
        AND later.episode_no = e.episode_no + 1
    WHERE e.interrupted
)
SELECT (year(lapsed_on) + (day_of_year >= '09-21')::INT)::INT AS fiscal_year,
    CASE
        WHEN day_of_year >= '12-21' OR day_of_year < '03-21' THEN 2
        WHEN day_of_year < '06-21' THEN 3
        WHEN day_of_year < '09-21' THEN 4
        ELSE 1
    END AS fiscal_quarter,
    count(*) AS n_interruptions,
    count(*) FILTER (episode_no = 1 AND n_pickup_days = 1) AS after_first_pickup,
    count(*) FILTER (days_away <= 90) AS back_soon,
    count(*) FILTER (days_away > 90) AS back_later,
    count(*) FILTER (days_away IS NULL) AS not_back
FROM interruptions
GROUP BY ALL
