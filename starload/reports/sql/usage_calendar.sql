WITH every_day AS (
    SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM dated_usage
)
SELECT day_key(fecha) AS sk_fecha, fecha, year(fecha)::INTEGER AS anio,
    month(fecha)::INTEGER AS mes, day(fecha)::INTEGER AS dia,
    [
        'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'
    ][month(fecha)] AS nombre_mes,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)]
        AS dia_semana,
    quarter(fecha)::INTEGER AS trimestre, month_key(fecha) AS anio_mes,
    isodow(fecha) > 5 AS es_fin_semana, day(fecha + 1) = 1 AS es_fin_mes,
    count(service) AS records, money(monto_sdr) AS monto_sdr
FROM every_day LEFT JOIN dated_usage USING (fecha)
GROUP BY fecha
