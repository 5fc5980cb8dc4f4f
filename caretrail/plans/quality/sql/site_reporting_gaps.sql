-- uses: pickup_rows
WITH RECURSIVE counted AS (
    SELECT *, row_number() OVER (PARTITION BY accessfilepath ORDER BY month_start) AS step
    FROM (
        SELECT accessfilepath, date_trunc('month', datatarv)::DATE AS month_start,
            sum(copies)::BIGINT AS n
        FROM pickup_rows
        WHERE datatarv IS NOT NULL
        GROUP BY ALL
    )
), baselines AS (
    SELECT accessfilepath, month_start AS through, step, [n] AS recent FROM counted WHERE step = 1
    UNION ALL
    SELECT c.accessfilepath, c.month_start, c.step,
        CASE WHEN n < list_avg(recent) / 2 AND n < list_avg(recent) - 3 * sqrt(list_avg(recent))
            THEN recent ELSE list_prepend(n, recent)[:6]
        END
    FROM baselines b
    JOIN counted c ON c.accessfilepath = b.accessfilepath AND c.step = b.step + 1
), months AS (
    SELECT DISTINCT accessfilepath,
        unnest(generate_series(DATE '2015-10-01', DATE '2019-12-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM counted
)
SELECT m.accessfilepath, m.month_start, coalesce(n, 0) AS n_rows, list_avg(recent) AS usual_rows,
    coalesce(n_rows < usual_rows / 2 AND n_rows < usual_rows - 3 * sqrt(usual_rows), false)
        AS is_gap
FROM months m
LEFT JOIN counted USING (accessfilepath, month_start)
ASOF LEFT JOIN baselines b ON b.accessfilepath = m.accessfilepath AND m.month_start > b.through
