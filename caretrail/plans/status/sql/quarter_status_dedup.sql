-- uses: active_status_quarterly
SELECT
    eval_date, nid, accessfilepath, provincia, designacao, sexo, age_band, datainiciotarv, outcome,
    count(*) OVER card - 1 AS n_removed
FROM active_status_quarterly
WINDOW card AS (PARTITION BY eval_date, nid)
QUALIFY row_number() OVER (card ORDER BY last_pickup DESC NULLS LAST, accessfilepath) = 1
