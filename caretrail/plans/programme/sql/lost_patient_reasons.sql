-- uses: tracing_rows, patients
SELECT accessfilepath, nid, hdd, provincia, distrito, designacao, sexo, datacomecoufaltar,
    CASE
        WHEN strftime(datacomecoufaltar, '%m-%d') BETWEEN '09-21' AND '12-20' THEN 1
        WHEN strftime(datacomecoufaltar, '%m-%d') BETWEEN '03-21' AND '06-20' THEN 3
        WHEN strftime(datacomecoufaltar, '%m-%d') BETWEEN '06-21' AND '09-20' THEN 4
        ELSE 2
    END AS fiscal_quarter,
    date_diff('year', datanasc, datacomecoufaltar)::INT AS age,
    date_diff('month', datainiciotarv, datacomecoufaltar)::INT AS months_on_art,
    -- The recorded reasons, with their English report labels.
    IF(codmotivoabandono IS NULL, 'No reason Specified', MAP {
        'DISTANCIA/DINHEIRO TRANSPORTE': 'Distance/Transportation Cost',
        'ESTA ACAMADO EM CASA': 'Bedridden at Home',
        'PROBLEMAS FAMILIARES': 'Family Issues',
        'INSATISFACCAO COM SERVICO NO HDD': 'Unsatisfied with HF Services',
        'DESMOTIVACAO': 'No Motivation',
        'TRATAMENTO TRADICIONAL': 'Taking Traditional Medication',
        'ESQUECEU A DATA': 'Forgot the Date',
        'PROBLEMAS DE ALIMENTACAO': 'Lack of Food',
        'EFEITOS SECUNDARIOS ARV': 'Side Effects of ARVs',
        'TRABALHO': 'Work',
        'OUTRO': 'Other',
        'VIAJOU': 'Travel'
    }[codmotivoabandono]) AS reason,
    codreferencia
FROM tracing_rows
JOIN patients USING (accessfilepath, nid)
WHERE datacomecoufaltar BETWEEN '2017-09-21' AND '2019-09-20'
