-- uses: active_status, six_month_criteria
WITH judged AS (
    SELECT accessfilepath, nid, true AS found,
        age > 14 AND months_on_art >= 12 AND adherence = 'aderiu' AND NOT on_isoniazid
            AND NOT advanced_stage AND NOT pregnant_or_feeding AND NOT group_flag AS is_stable,
        IF(is_stable AND (suppressed OR (cd4_last_high AND cd4_prior_high)),
            'eligible', 'not elegible') AS rule_1,
        IF(is_stable AND (suppressed OR (suppressed IS NULL AND (cd4_last_high OR cd4_prior_high))),
            'eligible', 'not elegible') AS rule_2
    FROM six_month_criteria
)
SELECT accessfilepath, nid, hdd, provincia, distrito, designacao, status, outcome,
    coalesce(found, false) AS assessed, rule_1, rule_2,
    IF(rule_2 = 'eligible' AND status = 'Active', 'eligible', 'not elegible') AS rule_final
FROM active_status
LEFT JOIN judged USING (accessfilepath, nid)
