-- uses: six_month_eligibility
SELECT provincia, distrito, designacao,
    count(*) FILTER (status = 'Active') AS n_active,
    count(*) FILTER (status = 'Not Active') AS n_not_active,
    count(*) FILTER (rule_final = 'eligible') AS n_eligible,
    count(*) FILTER (rule_final = 'not elegible') AS n_not_eligible
FROM six_month_eligibility
WHERE assessed AND designacao IS NOT NULL
GROUP BY ALL
