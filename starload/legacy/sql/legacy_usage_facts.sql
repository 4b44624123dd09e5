SELECT coalesce(day_key(u.fecha_transaccion), 19000101) AS sk_fecha,
    coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    coalesce(t.nk_id_tarifa, -1) AS nk_id_tarifa,
    list_position(['GPRS', 'PORTAL', 'CAMEL'], service)::BIGINT AS sk_servicio,
    volumen_kb, duracion_min, sdr AS monto_sdr, usd AS monto_local_usd, cantidad_eventos
FROM measured_usage u
LEFT JOIN legacy_dim_operador o ON o.nk_id_operador = u.clean_id
LEFT JOIN legacy_dim_tarifa t ON t.nk_id_tarifa = u.id_tarifa_aplicada
WHERE in_calendar(u.fecha_transaccion) IS NOT FALSE
