-- uses: quarter_pairs
WITH flows AS (
    SELECT start_date, a.sexo, a.age_band,
        true AS active_before,
        b.outcome = 'Active' AND a.age_band <> b.age_band AS aged_out,
        b.outcome = 'Dead' AS died,
        b.outcome = 'Dead' AND a.age_band <> b.age_band AS died_new_band,
        b.outcome IN ('LTFU', 'Abandon', 'ART Suspend') AS lost,
        b.outcome = 'Transferred Out' AS transferred
    FROM quarter_pairs WHERE a.outcome = 'Active'
    UNION ALL BY NAME
    SELECT start_date, b.sexo, b.age_band,
        true AS active_after,
        a.outcome = 'Active' AND a.age_band = b.age_band AS stayed,
        a.outcome = 'Active' AND a.age_band <> b.age_band AS aged_in,
        coalesce(a.outcome, '') <> 'Active' AND b.datainiciotarv > start_date AS new_in_care,
        coalesce(a.outcome, '') <> 'Active' AND b.datainiciotarv <= start_date AS returned
    FROM quarter_pairs WHERE b.outcome = 'Active'
)
SELECT start_date, sexo, age_band,
    count(CASE WHEN COLUMNS(* EXCLUDE (start_date, sexo, age_band)) THEN 1 END)
FROM flows
GROUP BY start_date, sexo, age_band
