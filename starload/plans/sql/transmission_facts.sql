-- The billing-file facts of the initial load, without their ids and with natural keys.
SELECT coalesce(day_key(l.fecha_creacion), -1) AS sk_fecha_creacion,
    coalesce(day_key(l.fecha_envio_ftp), -1) AS sk_fecha_envio,
    coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    coalesce(cleaned(l.estado_envio), 'DESCONOCIDO') AS estado_envio,
    coalesce(l.cantidad_cdrs_incluidos, 0) AS cantidad_cdrs_incluidos,
    coalesce(l.monto_total_sdr, 0)::DECIMAL(12, 4) AS monto_total_sdr,
    coalesce(l.intento_transmision, 0) AS intento_transmision,
    1 AS cantidad_envios
FROM byte_envio_tap_log l
LEFT JOIN load_dim_operador o ON o.nk_id_operador = cleaned(l.id_operador)
WHERE (in_calendar(l.fecha_creacion) AND in_calendar(l.fecha_envio_ftp)
    AND length(cleaned(l.estado_envio)) <= 30) IS NOT FALSE
