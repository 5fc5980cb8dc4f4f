-- uses: quarter_status_dedup
SELECT eval_date, 'sex_band_outcome' AS breakdown, sexo, age_band, outcome, count(*) AS n_patients
FROM quarter_status_dedup GROUP BY ALL
UNION ALL
SELECT eval_date, 'band_outcome', NULL, age_band, outcome, count(*)
FROM quarter_status_dedup GROUP BY ALL
UNION ALL
SELECT eval_date, 'sex', sexo, NULL, NULL, count(*) FROM quarter_status_dedup GROUP BY ALL
UNION ALL
SELECT eval_date, 'outcome', NULL, NULL, outcome, count(*) FROM quarter_status_dedup GROUP BY ALL
