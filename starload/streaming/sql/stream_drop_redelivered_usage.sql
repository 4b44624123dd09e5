SELECT service, id_operador, id_tarifa_aplicada, fecha_transaccion, quantity, monto_sdr,
    monto_local_usd, min(fecha_registro) AS fecha_registro
FROM all_usage
GROUP BY ALL
