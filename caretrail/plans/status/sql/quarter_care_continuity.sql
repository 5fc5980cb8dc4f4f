-- uses: quarter_pairs
SELECT start_date, b.sexo, b.age_band,
    count(*) AS active_after,
    count(*) FILTER (a.outcome = 'Active') AS in_care_before,
    count(*) FILTER (a.outcome IS DISTINCT FROM 'Active') AS not_in_care_before
FROM quarter_pairs
WHERE b.outcome = 'Active'
GROUP BY ALL
