-- The usage facts of the initial load, without their ids and with natural keys.
WITH quotes AS (
    SELECT fecha_desde, max(nk_id_tasa) AS nk_id_tasa
    FROM load_dim_tasa_cambio WHERE moneda_origen = 'SDR' GROUP BY ALL
)
SELECT coalesce(day_key(u.fecha_transaccion), -1) AS sk_fecha,
    coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    coalesce(t.nk_id_tarifa, -1) AS nk_id_tarifa,
    coalesce(q.nk_id_tasa, -1) AS nk_id_tasa,
    volumen_kb, duracion_min, sdr AS monto_sdr, usd AS monto_local_usd, cantidad_eventos
FROM measured_usage u
LEFT JOIN load_dim_operador o ON o.nk_id_operador = u.clean_id
LEFT JOIN load_dim_tarifa t ON t.nk_id_tarifa = u.id_tarifa_aplicada
ASOF LEFT JOIN quotes q ON u.fecha_transaccion >= q.fecha_desde
WHERE in_calendar(u.fecha_transaccion) IS NOT FALSE
