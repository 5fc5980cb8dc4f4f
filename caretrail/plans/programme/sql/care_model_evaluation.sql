-- uses: statuses_28_day, active_status, pickups, membership_rows
WITH cohort AS (
    SELECT b.*, year(b.revised_start) AS start_year, a.status = 'Active' AS retained, dias,
        floor(date_diff('year', datanasc, eval_date) / 10) AS age_decade,
        EXISTS (
            FROM membership_rows m WHERE m.accessfilepath = b.accessfilepath AND m.nid = b.nid
                AND datainscricao <= eval_date AND (datasaida IS NULL OR datasaida > eval_date)
        ) AS in_group
    FROM statuses_28_day b
    JOIN active_status a USING (accessfilepath, nid)
    JOIN (
        SELECT DISTINCT ON (accessfilepath, nid) * FROM pickups WHERE datatarv <= DATE '2018-12-21'
        ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
    ) USING (accessfilepath, nid)
    WHERE eval_date = DATE '2018-12-21' AND b.status = 'Active'
), arms AS (
    SELECT *, unnest(['support_group', 'same_day_start', 'long_supply']) AS care_model,
        unnest([
            in_group,
            CASE WHEN datainiciotarv = datadiagnostico THEN true
                WHEN datainiciotarv > datadiagnostico THEN false END,
            CASE WHEN dias BETWEEN 83 AND 97 OR dias BETWEEN 173 AND 187 THEN true
                WHEN dias BETWEEN 21 AND 35 THEN false END
        ]) AS is_case
    FROM cohort
), cases AS (
    SELECT *, avg(retained::INT) FILTER (NOT is_case) OVER (
        PARTITION BY care_model, provincia, sexo, start_year, age_decade
    ) AS control_share
    FROM arms
    QUALIFY is_case
)
SELECT care_model, provincia, count(*) AS n_cases, count(control_share) AS n_matched,
    avg(retained::INT) FILTER (control_share IS NOT NULL) AS case_retention,
    avg(control_share) AS control_retention
FROM cases
GROUP BY ALL
