-- uses: patients, pickups, pickup_adherence, medicine_rows, consult_rows, membership_rows
-- uses: viral_loads, results
WITH latest_loads AS (
    SELECT accessfilepath, nid, max(resultado) <= 1000 AS suppressed
    FROM viral_loads
    WHERE dataresultado < DATE '2019-12-21'
    GROUP BY accessfilepath, nid, dataresultado
    QUALIFY dataresultado = max(dataresultado) OVER (PARTITION BY nid)
), cd4 AS (
    SELECT accessfilepath, nid,
        list(resultado >= 350 ORDER BY dataresultado DESC, resultado DESC NULLS LAST) AS high
    FROM results
    WHERE codexame = 'CD4' AND codparametro <> 'ABSOLUTO' AND dataresultado < DATE '2019-12-21'
    GROUP BY ALL
)
SELECT accessfilepath, nid, hdd, provincia, distrito, designacao,
    date_diff('year', datanasc, DATE '2019-12-21')::INT AS age,
    date_diff('month', datainiciotarv, DATE '2019-12-21')::INT AS months_on_art,
    adherence,
    EXISTS (
        FROM medicine_rows r WHERE r.accessfilepath = p.accessfilepath AND r.nid = p.nid
            AND codtratamento LIKE 'ISONIAZ%' AND datatratamento >= DATE '2019-06-21'
    ) AS on_isoniazid,
    EXISTS (
        FROM consult_rows r WHERE r.accessfilepath = p.accessfilepath AND r.nid = p.nid
            AND regexp_matches(estadiooms, '^(III|IV)')
    ) AS advanced_stage,
    EXISTS (
        FROM t_adulto r WHERE r.accessfilepath = p.accessfilepath AND r.nid = p.nid
            AND (gravida = 1 OR upper(trim(tipoaleitamento, ' ')) LIKE 'M%')
    ) AS pregnant_or_feeding,
    EXISTS (
        FROM membership_rows r WHERE r.accessfilepath = p.accessfilepath AND r.nid = p.nid
            AND (datasaida IS NULL OR datasaida <= DATE '2019-12-21')
    ) AS group_flag,
    suppressed, high[1] AS cd4_last_high, high[2] AS cd4_prior_high
FROM patients p
SEMI JOIN (FROM pickups WHERE datatarv <= DATE '2019-12-21') USING (accessfilepath, nid)
LEFT JOIN pickup_adherence USING (accessfilepath, nid)
LEFT JOIN latest_loads USING (accessfilepath, nid)
LEFT JOIN cd4 USING (accessfilepath, nid)
