-- uses: visits_at_report_dates
SELECT *,
    CASE WHEN datainiciotarv < eval_date
        AND (last_consult >= eval_date - 30 OR next_pickup >= eval_date
            OR (last_pickup >= eval_date - 30
                AND (datasaidatarv IS NULL OR datasaidatarv > eval_date
                    OR datasaidatarv < last_pickup)))
        THEN 'Active' ELSE 'Not Active'
    END AS status,
    CASE
        WHEN status = 'Active' THEN 'Active'
        WHEN codestado = 'TRANSFERIDO PARA' AND datasaidatarv < eval_date THEN 'Transferred Out'
        WHEN codestado = 'OBITO' AND datasaidatarv < eval_date THEN 'Dead'
        ELSE 'LTFU'
    END AS outcome
FROM visits_at_report_dates
WHERE NOT early AND last_pickup IS NOT NULL
