WITH members AS (
    SELECT range::DATE AS fecha, day_key(fecha) AS sk_fecha
    FROM range(DATE '2019-01-01', DATE '2037-01-01', INTERVAL 1 DAY)
    UNION ALL
    SELECT DATE '1900-01-01', -1
), facts AS (
    SELECT fecha_transaccion AS time, true AS is_usage, sdr,
        in_calendar(time) IS FALSE AS is_recovered
    FROM measured_usage WHERE (year(time) BETWEEN 2019 AND 2036) IS NOT FALSE
    UNION ALL
    SELECT fecha_creacion, false, coalesce(monto_total_sdr, 0), NOT well_dated
    FROM screened_transmissions
    WHERE NOT too_long AND (year(fecha_creacion) BETWEEN 2019 AND 2036
        AND year(fecha_envio_ftp) BETWEEN 2019 AND 2036) IS NOT FALSE
)
SELECT sk_fecha, fecha, year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes,
    day(fecha)::INTEGER AS dia,
    if(sk_fecha < 0, 'DESCONOCIDO', [
        'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'
    ][month(fecha)]) AS nombre_mes,
    if(sk_fecha < 0, 'DESCONOCIDO', [
        'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'
    ][isodow(fecha)]) AS dia_semana,
    if(sk_fecha < 0, 0, quarter(fecha))::INTEGER AS trimestre, month_key(fecha) AS anio_mes,
    isodow(fecha) > 5 AS es_fin_semana, day(fecha + 1) = 1 AS es_fin_mes,
    count(*) FILTER (is_usage) AS usage_facts, count(*) FILTER (NOT is_usage) AS tap_facts,
    count(*) FILTER (is_recovered) AS recovered_facts,
    sum(if(is_recovered, sdr, 0))::DECIMAL(38, 4) AS recovered_sdr
FROM members LEFT JOIN facts ON sk_fecha = coalesce(day_key(time), -1)
GROUP BY sk_fecha, fecha
