-- uses: six_month_criteria, six_month_eligibility, pickups, membership_rows, viral_loads, results
WITH loads AS (
    SELECT accessfilepath, nid, dataresultado AS vl_date, max(resultado) AS vl_value
    FROM viral_loads
    WHERE dataresultado < DATE '2019-12-21'
    GROUP BY accessfilepath, nid, dataresultado
    QUALIFY dataresultado = max(dataresultado) OVER (PARTITION BY nid)
), cd4_results AS (
    SELECT accessfilepath, nid,
        list(dataresultado ORDER BY dataresultado DESC) AS cd4_dates,
        list(resultado ORDER BY dataresultado DESC, resultado DESC NULLS LAST) AS cd4_values
    FROM results
    WHERE codexame = 'CD4' AND codparametro <> 'ABSOLUTO' AND dataresultado < DATE '2019-12-21'
    GROUP BY ALL
), memberships AS (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM membership_rows
    ORDER BY datasaida IS NULL OR datasaida <= DATE '2019-12-21' DESC,
        datainscricao DESC NULLS LAST, datasaida DESC NULLS LAST
), forms AS (
    SELECT DISTINCT ON (accessfilepath, nid) accessfilepath, nid, gravida,
        nullif(upper(trim(tipoaleitamento, ' ')), '') AS feeding
    FROM t_adulto
    ORDER BY coalesce(gravida = 1 OR feeding LIKE 'M%', false) DESC,
        gravida DESC NULLS LAST, feeding DESC NULLS LAST
), supplied AS (
    SELECT DISTINCT ON (accessfilepath, nid) *,
        min(datatarv) OVER (PARTITION BY accessfilepath, nid) AS first_pickup
    FROM pickups
    WHERE datatarv <= DATE '2019-12-21'
    ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
)
SELECT c.*, vl_date, vl_value,
    cd4_dates[1] AS cd4_last_date, cd4_values[1] AS cd4_last_value,
    cd4_dates[2] AS cd4_prior_date, cd4_values[2] AS cd4_prior_value,
    datainscricao AS group_joined, datasaida AS group_left, gravida, feeding AS tipoaleitamento,
    first_pickup, datatarv AS last_pickup, dataproxima AS next_pickup, dias AS last_supply,
    status, rule_1, rule_2, rule_final
FROM six_month_criteria c
JOIN six_month_eligibility USING (accessfilepath, nid)
JOIN supplied USING (accessfilepath, nid)
LEFT JOIN loads USING (accessfilepath, nid)
LEFT JOIN cd4_results USING (accessfilepath, nid)
LEFT JOIN memberships USING (accessfilepath, nid)
LEFT JOIN forms USING (accessfilepath, nid)
