-- The three usage feeds as one, with the cleaned operator id beside the raw one.
SELECT *, cleaned(id_operador) AS clean_id, coalesce(clean_id, 'N/A') AS partner
FROM (
    SELECT 'GPRS' AS service, id_operador, id_tarifa_aplicada,
        fecha_hora_conexion AS fecha_transaccion, total_volumen_kb AS quantity,
        monto_sdr, monto_local_usd, fecha_registro
    FROM byte_gprs_sv
    UNION ALL
    SELECT 'PORTAL', id_operador, id_tarifa_aplicada, fecha_hora_llamada, duracion_facturada_min,
        monto_sdr, monto_local_usd, fecha_registro
    FROM byte_portal_sv
    UNION ALL
    SELECT 'CAMEL', id_operador, id_tarifa_aplicada, fecha_hora_evento, 1.00,
        monto_sdr, monto_local_usd, fecha_registro
    FROM byte_camel_sv
)
