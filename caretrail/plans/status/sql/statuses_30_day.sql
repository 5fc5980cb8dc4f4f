-- uses: visits_at_report_dates
SELECT *,
    CASE WHEN dataabertura IS NOT NULL AND next_pickup IS NOT NULL AND next_consult IS NOT NULL
        AND datainiciotarv < eval_date
        AND (next_consult >= eval_date - 30
            OR (next_pickup >= eval_date - 30
                AND (datasaidatarv IS NULL OR datasaidatarv > eval_date
                    OR (datasaidatarv < last_pickup AND datasaidatarv < last_consult))))
        THEN 'Active' ELSE 'Not Active'
    END AS status,
    CASE
        WHEN status = 'Active' THEN 'Active'
        WHEN datasaidatarv <= eval_date AND (last_pickup IS NOT NULL OR last_consult < eval_date)
            AND coded_exit IS NOT NULL THEN coded_exit
        WHEN codestado IS NULL THEN 'LTFU'
        WHEN (datasaidatarv IS NULL OR datasaidatarv > eval_date)
            AND (next_pickup < eval_date - 30 OR next_consult < eval_date - 30) THEN 'LTFU'
    END AS outcome,
    IF(last_pickup IS NULL AND outcome = coded_exit, NULL, outcome) AS draft_outcome
FROM visits_at_report_dates
WHERE NOT early
