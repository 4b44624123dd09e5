WITH arrivals AS (
    SELECT *, fecha_registro::DATE AS registered_on,
        if(in_calendar(fecha_transaccion), day_key(fecha_transaccion), NULL) AS day_number
    FROM all_usage
), marked AS (
    SELECT *, (
        SELECT coalesce(max(day_number), 19000101)
        FROM arrivals seen WHERE seen.registered_on < a.registered_on
    ) AS mark
    FROM arrivals a
)
SELECT registered_on, service, mark, count(*) AS records,
    count(*) - count(fecha_transaccion) AS untimed,
    count(fecha_transaccion) - count(day_number) AS off_calendar,
    count(*) FILTER (day_number <= mark) AS late,
    count(*) FILTER (day_number > mark) AS loaded,
    coalesce(sum(monto_sdr) FILTER (day_number <= mark), 0) AS late_sdr
FROM marked
GROUP BY ALL
