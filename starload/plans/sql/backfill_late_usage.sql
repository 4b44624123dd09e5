SELECT sk_fecha,
    count(*) FILTER (known) AS rows_before, coalesce(sum(sdr) FILTER (known), 0) AS sdr_before,
    count(*) AS rows_after, money(sdr) AS sdr_after
FROM (
    SELECT coalesce(day_key(fecha_transaccion), -1) AS sk_fecha, sdr,
        fecha_registro < TIMESTAMP '2024-03-01' AS known
    FROM measured_usage
    WHERE in_calendar(fecha_transaccion) IS NOT FALSE
)
WHERE known OR sk_fecha > 20240131
GROUP BY ALL
