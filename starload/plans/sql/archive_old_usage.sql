WITH facts AS (
    SELECT *, if(sk_fecha < 0, 190001, sk_fecha // 100) AS anio_mes,
        unnest(if(sk_fecha BETWEEN 0 AND 20240131, ['archive', 'summary'], ['live'])) AS place
    FROM usage_facts
)
SELECT place, anio_mes, nk_id_operador,
    if(place = 'summary', count(DISTINCT nk_id_tarifa), count(*)) AS stored_rows, count(*) AS facts,
    sum(volumen_kb) AS volumen_kb, sum(duracion_min) AS duracion_min, sum(monto_sdr) AS monto_sdr,
    sum(monto_local_usd) AS monto_local_usd, sum(cantidad_eventos)::BIGINT AS cantidad_eventos
FROM facts GROUP BY place, anio_mes, nk_id_operador
