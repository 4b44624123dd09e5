WITH versions AS (
    SELECT * FROM refresh_dim_operador WHERE sk_operador <> -1
), firsts AS (
    SELECT nk_id_operador AS clean_id, min(fecha_inicio_vigencia) AS since
    FROM versions GROUP BY ALL
)
SELECT partner AS id_operador,
    CASE
        WHEN coalesce(u.clean_id, '') = '' THEN 'missing'
        WHEN since IS NULL THEN 'unlisted'
        WHEN fecha < since THEN 'too_early'
        ELSE 'misspelt'
    END AS cause,
    count(*) AS records, money(monto_sdr) AS monto_sdr,
    min(fecha) AS first_day, max(fecha) AS last_day
FROM dated_usage u LEFT JOIN firsts USING (clean_id)
WHERE NOT EXISTS (
    SELECT 1 FROM versions WHERE nk_id_operador = u.id_operador
        AND u.fecha BETWEEN fecha_inicio_vigencia AND fecha_fin_vigencia
)
GROUP BY ALL
