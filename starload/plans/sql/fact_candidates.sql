-- The source rows of both fact tables, with what decides whether and when they are loaded.
SELECT 'fact_roaming' AS table_name, coalesce(day_key(fecha_transaccion), -1) AS date_key,
    fecha_registro::DATE AS arrived, sdr,
    in_calendar(fecha_transaccion) IS NOT FALSE AS fit_at_first, fit_at_first AS fit_later
FROM measured_usage
UNION ALL
SELECT 'fact_envio_tap', sk_fecha_creacion, fecha_registro::DATE, coalesce(monto_total_sdr, 0),
    fit_at_first, fit_later
FROM screened_transmissions
