WITH feed_rows AS (
    SELECT 'byte_' || lower(service) || '_sv' AS table_name, clean_id, id_tarifa_aplicada,
        monto_sdr AS sdr, fecha_transaccion AS moment,
        'fecha_hora_' || MAP {'GPRS': 'conexion', 'PORTAL': 'llamada', 'CAMEL': 'evento'}[service]
            AS time_column
    FROM all_usage
    UNION ALL
    SELECT 'byte_envio_tap_log', cleaned(id_operador), NULL, monto_total_sdr, fecha_creacion,
        'fecha_creacion'
    FROM byte_envio_tap_log
    UNION ALL
    SELECT 'byte_envio_tap_log', NULL, NULL, monto_total_sdr, fecha_envio_ftp, 'fecha_envio_ftp'
    FROM byte_envio_tap_log
)
SELECT table_name, column_name, missing_value, count(*) AS row_count, money(sdr) AS total_sdr
FROM (
    SELECT table_name, 'id_operador' AS column_name, clean_id AS missing_value, sdr FROM feed_rows
    WHERE clean_id NOT IN (SELECT nk_id_operador FROM load_dim_operador)
    UNION ALL
    SELECT table_name, 'id_tarifa_aplicada', id_tarifa_aplicada::VARCHAR, sdr FROM feed_rows
    WHERE id_tarifa_aplicada NOT IN (SELECT nk_id_tarifa FROM load_dim_tarifa)
    UNION ALL
    SELECT table_name, time_column, strftime(moment, '%Y%m%d'), sdr FROM feed_rows
    WHERE NOT in_calendar(moment)
)
GROUP BY ALL
