-- Usage with the tariff and rate versions of its time, and the operator's by raw and by cleaned id.
SELECT u.*, coalesce(day_key(u.fecha_transaccion), -1) AS sk_fecha,
    (SELECT max(version_no) FROM refresh_dim_operador WHERE nk_id_operador = u.id_operador
        AND u.fecha_transaccion::DATE BETWEEN fecha_inicio_vigencia AND fecha_fin_vigencia
    ) AS by_raw_id,
    (SELECT max(version_no) FROM refresh_dim_operador WHERE nk_id_operador = u.clean_id
        AND u.fecha_transaccion::DATE BETWEEN fecha_inicio_vigencia AND fecha_fin_vigencia
    ) AS by_clean_id,
    (SELECT max(version_no) FROM refresh_dim_tarifa WHERE nk_id_tarifa = u.id_tarifa_aplicada
        AND u.fecha_transaccion::DATE BETWEEN fecha_inicio_vigencia AND fecha_fin_vigencia
    ) AS tariff,
    (SELECT arg_max({id: nk_id_tasa, version: version_no}, sk_tasa) FROM refresh_dim_tasa_cambio
        WHERE moneda_origen || '/' || moneda_destino = 'SDR/USD'
        AND u.fecha_transaccion BETWEEN fecha_desde AND fecha_hasta
    ) AS rate
FROM measured_usage u
WHERE in_calendar(u.fecha_transaccion) IS NOT FALSE
