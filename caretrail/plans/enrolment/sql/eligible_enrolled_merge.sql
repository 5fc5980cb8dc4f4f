-- uses: enrolment_facility_totals, eligible_counts
WITH merged AS (
    SELECT vintage, provincia, distrito, designacao, max(hdd) AS hdd, max(enrol3mo) AS enrol3mo,
        max(enrol6mo) AS enrol6mo, max(n_eligible) AS n_eligible, sum(side)::INT AS merge_side
    FROM (
        SELECT *, 1 AS side FROM enrolment_facility_totals
        UNION ALL BY NAME
        SELECT *, 2 AS side FROM eligible_counts
    )
    GROUP BY ALL
)
SELECT *,
    vintage = 'old' OR (vintage = 'new' AND count(*) FILTER (vintage = 'old') OVER names = 0) AS kept
FROM merged
WINDOW names AS (PARTITION BY provincia, distrito, designacao)
