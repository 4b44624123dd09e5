SELECT anio_mes, coalesce(past.status, 'N/A') AS status_then,
    coalesce(present.status, 'N/A') AS status_now,
    count(*) AS records, count(DISTINCT clean_id) AS operators, money(monto_sdr) AS monto_sdr
FROM dated_usage
LEFT JOIN refresh_dim_operador past ON past.nk_id_operador = clean_id
    AND fecha BETWEEN past.fecha_inicio_vigencia AND past.fecha_fin_vigencia
LEFT JOIN refresh_dim_operador present ON present.nk_id_operador = clean_id
    AND present.fecha_fin_vigencia = DATE '2999-12-31'
GROUP BY ALL
