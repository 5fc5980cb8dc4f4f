-- uses: retention_at_horizons
SELECT
    split_part(horizon, ' ', 1)::INT AS horizon_months, provincia, fiscal_year,
    count(*) AS n_patients,
    count(*) FILTER (outcome = 'Retained') AS n_retained,
    count(*) FILTER (outcome = 'LTFU') AS n_lost,
    count(*) FILTER (outcome = 'Transferred Out') AS n_transferred,
    count(*) FILTER (outcome = 'Dead') AS n_dead,
    count(*) FILTER (outcome = 'Not Evaluated') AS n_not_evaluated,
    n_retained / nullif(n_patients - n_not_evaluated, 0) AS retention_rate
FROM retention_at_horizons
WHERE horizon IN ('6 months', '12 months', '24 months', '36 months')
GROUP BY horizon, provincia, fiscal_year
