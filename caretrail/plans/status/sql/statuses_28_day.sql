-- uses: visits_at_report_dates
SELECT *,
    CASE WHEN last_pickup IS NOT NULL AND dataabertura IS NOT NULL AND revised_start < eval_date
        AND (next_consult >= eval_date - 28
            OR (next_pickup >= eval_date - 28
                AND (datasaidatarv IS NULL OR datasaidatarv > eval_date
                    OR datasaidatarv < last_pickup OR datasaidatarv < last_consult)))
        THEN 'Active' ELSE 'Not Active'
    END AS status,
    CASE
        WHEN datasaidatarv < last_consult THEN 'LTFU'
        WHEN status = 'Active' THEN 'Active'
        WHEN codestado IS NULL OR datasaidatarv < last_pickup THEN 'LTFU'
        WHEN (datasaidatarv IS NULL OR datasaidatarv > eval_date)
            AND (next_pickup < eval_date - 28 OR next_consult < eval_date - 28) THEN 'LTFU'
        WHEN datasaidatarv <= eval_date
            AND (last_pickup < eval_date OR last_consult < eval_date OR last_pickup = last_consult)
            THEN coded_exit
    END AS draft_outcome,
    IF(last_pickup IS NULL AND next_consult IS NULL, 'LTFU', draft_outcome) AS outcome
FROM visits_at_report_dates
