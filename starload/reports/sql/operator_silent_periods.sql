WITH active AS (
    SELECT partner, fecha, count(*) AS records FROM dated_usage GROUP BY ALL
)
SELECT a.partner AS id_operador, a.fecha + 1 AS first_day, b.fecha - 1 AS last_day,
    (b.fecha - a.fecha - 1)::INTEGER AS silent_days,
    (SELECT sum(records)::BIGINT FROM active w
        WHERE w.partner = a.partner AND w.fecha BETWEEN a.fecha - 6 AND a.fecha
    ) AS records_week_before
FROM active a ASOF JOIN active b ON a.partner = b.partner AND a.fecha < b.fecha
WHERE b.fecha - a.fecha > 3
