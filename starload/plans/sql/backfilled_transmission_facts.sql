-- Files loaded on 2024-01-15, appended on 2024-02-29, and then backfilled after 2023-12-31.
WITH first_load AS (
    SELECT coalesce(max(sk_fecha_creacion), 19000101) AS mark
    FROM screened_transmissions WHERE fit_at_first AND fecha_registro < TIMESTAMP '2024-01-16'
), stored AS (
    SELECT *, sk_fecha_creacion <= mark AS is_early
    FROM screened_transmissions, first_load
    WHERE if(is_early, fit_at_first, fit_later) AND (
        sk_fecha_creacion > 20231231
        OR fecha_registro < if(is_early, TIMESTAMP '2024-01-16', TIMESTAMP '2024-03-01')
    )
)
SELECT sk_fecha_creacion, coalesce(day_key(l.fecha_envio_ftp), -1) AS sk_fecha_envio,
    coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    coalesce(o.version_no, 1) AS operator_version,
    coalesce(if(is_early, cleaned(l.estado_envio), l.estado_envio), 'DESCONOCIDO') AS estado_envio,
    coalesce(l.cantidad_cdrs_incluidos, 0) AS cantidad_cdrs_incluidos,
    coalesce(l.monto_total_sdr, 0)::DECIMAL(12, 4) AS monto_total_sdr,
    coalesce(l.intento_transmision, if(is_early, 0, 1)) AS intento_transmision,
    1 AS cantidad_envios
FROM stored l
LEFT JOIN refresh_dim_operador o
    ON o.nk_id_operador = if(is_early, cleaned(l.id_operador), l.id_operador)
    AND coalesce(l.fecha_creacion::DATE, DATE '1900-01-01')
        BETWEEN o.fecha_inicio_vigencia AND o.fecha_fin_vigencia
