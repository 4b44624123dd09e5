WITH calls AS (
    SELECT partner, fecha_transaccion AS began,
        began + to_microseconds((quantity * 100)::BIGINT * 600000) AS ended
    FROM dated_usage WHERE service = 'PORTAL' AND quantity > 0
), call_days AS (
    SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS dawn FROM calls
), moments AS (
    SELECT partner, dawn, greatest(began, dawn) AS moment, count(*) AS starting
    FROM call_days GROUP BY ALL
), levels AS (
    SELECT partner, dawn, moment, starting, count(*) AS in_progress
    FROM moments JOIN call_days USING (partner, dawn)
    WHERE began <= moment AND moment < ended
    GROUP BY ALL
)
SELECT partner AS id_operador, dawn::DATE AS fecha, sum(starting)::BIGINT AS calls,
    max(in_progress) AS peak_calls, first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
