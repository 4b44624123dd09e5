SELECT service,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)]
        AS dia_semana,
    day(fecha + 1) = 1 AS es_fin_mes, isodow(fecha) > 5 AS es_fin_semana,
    count(DISTINCT fecha) AS active_days, count(*) AS records,
    count(*) / count(DISTINCT fecha) AS records_per_day,
    money(quantity)::DOUBLE / count(DISTINCT fecha) AS quantity_per_day,
    money(monto_local_usd)::DOUBLE / count(DISTINCT fecha) AS usd_per_day
FROM dated_usage
GROUP BY ALL
