SELECT *, fecha_transaccion::DATE AS fecha, month_key(fecha_transaccion) AS anio_mes
FROM all_usage
WHERE in_calendar(fecha_transaccion)
