SELECT day_key(l.dated) AS sk_fecha, coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    if(length(label) > 30, 'DESCONOCIDO', label) AS estado_envio,
    coalesce(l.cantidad_cdrs_incluidos, 0) AS cantidad_cdrs_incluidos,
    coalesce(l.monto_total_sdr, 0)::DECIMAL(12, 4) AS monto_total_sdr,
    coalesce(l.intento_transmision, 1) AS intento_transmision,
    1 AS cantidad_envios
FROM (
    SELECT *, coalesce(fecha_envio_ftp, fecha_creacion, TIMESTAMP '2024-04-01') AS dated
    FROM legacy_statuses
) l
LEFT JOIN legacy_dim_operador o ON o.nk_id_operador = cleaned(l.id_operador)
WHERE in_calendar(l.dated)
