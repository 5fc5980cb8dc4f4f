-- uses: care_episodes
WITH steps AS (
    SELECT year(episode_start)::INT AS cohort_year,
        (least(episode_end, DATE '2019-12-21') - episode_start)::INT AS duration_days,
        count(*) FILTER (interrupted) AS n_events,
        count(*) FILTER (NOT interrupted) AS n_censored
    FROM care_episodes
    WHERE episode_no = 1 AND episode_start >= DATE '2012-01-01'
    GROUP BY ALL
), at_risk AS (
    SELECT cohort_year, duration_days, (
        SELECT sum(n_events + n_censored)::BIGINT FROM steps longer
        WHERE longer.cohort_year = s.cohort_year AND longer.duration_days >= s.duration_days
    ) AS n_at_risk, n_events, n_censored
    FROM steps s
)
SELECT *,
    product(1 - n_events / n_at_risk) OVER (PARTITION BY cohort_year ORDER BY duration_days)
        AS survival
FROM at_risk
