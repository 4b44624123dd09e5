SELECT sk_fecha_creacion, coalesce(day_key(l.fecha_envio_ftp), -1) AS sk_fecha_envio,
    coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    coalesce(o.version_no, 1) AS operator_version,
    coalesce(l.estado_envio, 'DESCONOCIDO') AS estado_envio,
    coalesce(l.cantidad_cdrs_incluidos, 0) AS cantidad_cdrs_incluidos,
    coalesce(l.monto_total_sdr, 0)::DECIMAL(12, 4) AS monto_total_sdr,
    coalesce(l.intento_transmision, 1) AS intento_transmision,
    1 AS cantidad_envios
FROM screened_transmissions l
LEFT JOIN refresh_dim_operador o ON o.nk_id_operador = l.id_operador
    AND l.fecha_creacion::DATE BETWEEN o.fecha_inicio_vigencia AND o.fecha_fin_vigencia
WHERE fit_later AND sk_fecha_creacion > (
    SELECT coalesce(max(sk_fecha_creacion), 19000101)
    FROM screened_transmissions WHERE fit_at_first AND fecha_registro < TIMESTAMP '2024-01-16'
)
