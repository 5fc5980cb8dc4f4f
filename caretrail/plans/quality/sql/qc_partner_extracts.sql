-- uses: retention_full_history
SELECT upper(hdd[:3]) AS partner, outcome, count(*) AS n_patients
FROM retention_full_history
GROUP BY ALL
