SELECT DISTINCT ON (partner, anio_mes) partner AS id_operador, anio_mes,
    fecha_transaccion AS starts_at,
    count(*) OVER (
        PARTITION BY partner ORDER BY epoch_us(fecha_transaccion)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS busy_records,
    count(*) OVER (PARTITION BY partner, anio_mes) AS month_records
FROM dated_usage
ORDER BY busy_records DESC, starts_at
