-- uses: patients, pickups, consults, viral_loads
WITH starting AS (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM pickups WHERE tipotarv = 'INICIA'
    ORDER BY datatarv, dataproxima NULLS FIRST, idtarv
), latest AS (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM pickups WHERE datatarv < DATE '2020-01-01'
    ORDER BY datatarv DESC, dataproxima DESC NULLS LAST, idtarv DESC
), seen AS (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM consults
    WHERE dataseguimento < DATE '2020-01-01'
    ORDER BY dataseguimento DESC, dataproximaconsulta DESC NULLS LAST
), loads AS (
    SELECT *, MAP {'NOT FAILED': 'SUPPRESSED', 'FAILED': 'NOT SUPPRESSED'}[vl_status] AS class
    FROM viral_loads WHERE dataresultado < DATE '2020-01-01'
), oldest AS (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM loads
    ORDER BY dataresultado, resultado NULLS FIRST
), newest AS (
    SELECT DISTINCT ON (accessfilepath, nid) * FROM loads
    ORDER BY dataresultado DESC, resultado DESC NULLS LAST
)
SELECT
    accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, datanasc, current_age,
    CASE WHEN year(datanasc) <= 2019 AND year(datanasc) <> 1969 THEN [
        '0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50+'
    ][least((2019 - year(datanasc)) // 5, 10) + 1] END AS age_band,
    codproveniencia, dataabertura, (dataabertura - datadiagnostico)::INT AS diagnosis_to_care,
    datainiciotarv, datasaidatarv, codestado,
    starting.datatarv AS first_pickup, starting.codregime AS first_regimen,
    latest.datatarv AS last_pickup, latest.dataproxima AS next_pickup,
    latest.codregime AS last_regimen, (first_pickup - last_pickup)::INT AS time_on_art_days,
    dataseguimento AS last_consult, dataproximaconsulta AS next_consult,
    oldest.resultado AS first_vl, oldest.dataresultado AS first_vl_date,
    oldest.class AS first_vl_class,
    newest.resultado AS recent_vl, newest.dataresultado AS recent_vl_date,
    newest.class AS recent_vl_class
FROM patients
LEFT JOIN starting USING (accessfilepath, nid)
LEFT JOIN latest USING (accessfilepath, nid)
LEFT JOIN seen USING (accessfilepath, nid)
LEFT JOIN oldest USING (accessfilepath, nid)
LEFT JOIN newest USING (accessfilepath, nid)
