SELECT service, clean_id AS id_operador, coalesce(id_tarifa_aplicada, -1) AS id_tarifa,
    fecha_transaccion, volumen_kb, duracion_min, sdr AS monto_sdr, usd AS monto_local_usd,
    cantidad_eventos
FROM measured_usage
