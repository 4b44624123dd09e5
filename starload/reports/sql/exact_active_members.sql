SELECT coalesce(in_day, in_month, 'all') AS period, coalesce(feed, 'all') AS service,
    count(*) AS records, count(DISTINCT clean_id) AS operators,
    count(DISTINCT id_tarifa_aplicada) AS tariffs
FROM (
    SELECT *, service AS feed, fecha::VARCHAR AS in_day, strftime(fecha, '%Y-%m') AS in_month
    FROM dated_usage
)
GROUP BY ROLLUP (in_month, in_day), ROLLUP (feed)
HAVING count(*) > 0
