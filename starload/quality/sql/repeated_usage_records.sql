SELECT service, id_operador, id_tarifa_aplicada, fecha_transaccion, quantity, monto_sdr,
    monto_local_usd, count(*) AS copies,
    min(fecha_registro) AS first_registered, max(fecha_registro) AS last_registered,
    coalesce(sum(monto_sdr) - max(monto_sdr), 0)::DECIMAL(38, 4) AS excess_sdr
FROM all_usage
GROUP BY ALL
HAVING count(*) > 1
