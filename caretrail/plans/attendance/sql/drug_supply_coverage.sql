-- Day by day: a day is uncovered when the shortfall, days passed less days supplied, sets a record.
-- uses: pickups, patient_dates_revised
WITH supplies AS (
    SELECT DISTINCT ON (accessfilepath, nid, datatarv) accessfilepath, nid, datatarv AS day,
        IF(dias BETWEEN 1 AND 187, dias, 30) AS supply
    FROM pickups
    WHERE datatarv <= DATE '2019-12-21'
    ORDER BY dataproxima DESC NULLS LAST, idtarv DESC
), days AS (
    SELECT accessfilepath, nid,
        unnest(generate_series(first_day, least(revised_exit, DATE '2019-12-21'), INTERVAL 1 DAY))
            ::DATE AS day
    FROM (SELECT accessfilepath, nid, min(day) AS first_day FROM supplies GROUP BY ALL)
    LEFT JOIN patient_dates_revised USING (accessfilepath, nid)
), shortfalls AS (
    SELECT *, sum(1 - coalesce(supply, 0)) OVER patient AS shortfall,
        count(supply) OVER patient AS pickup_no
    FROM days
    LEFT JOIN supplies USING (accessfilepath, nid, day)
    WINDOW patient AS (PARTITION BY accessfilepath, nid ORDER BY day)
), spells AS (
    SELECT accessfilepath, nid, year(day)::INT AS calendar_year, pickup_no,
        count(*) AS n_days, count(*) FILTER (uncovered) AS gap
    FROM (
        SELECT *, shortfall > greatest(0, max(shortfall) OVER (
            PARTITION BY accessfilepath, nid
            ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS uncovered
        FROM shortfalls
    )
    GROUP BY ALL
)
SELECT accessfilepath, nid, calendar_year, sum(n_days)::INT AS days_observed,
    sum(n_days - gap)::INT AS days_covered, days_covered / days_observed AS coverage,
    max(gap)::INT AS longest_gap
FROM spells
GROUP BY accessfilepath, nid, calendar_year
