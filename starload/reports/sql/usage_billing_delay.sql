WITH files AS (
    SELECT DISTINCT cleaned(id_operador) AS recipient, fecha_creacion
    FROM byte_envio_tap_log WHERE in_calendar(fecha_creacion) AND cleaned(estado_envio) = 'ENV'
), waits AS (
    SELECT *, epoch_us(fecha_creacion) - epoch_us(fecha_registro) AS microseconds
    FROM all_usage ASOF LEFT JOIN files ON clean_id = recipient AND fecha_registro <= fecha_creacion
    WHERE id_operador IS NOT NULL
)
SELECT clean_id AS id_operador, count(*) AS records,
    count(*) - count(microseconds) AS waiting_records,
    coalesce(sum(monto_sdr) FILTER (microseconds IS NULL), 0) AS waiting_sdr,
    sum(microseconds)::DOUBLE / nullif(count(microseconds), 0) / 3.6e9 AS mean_wait_hours,
    max(microseconds) / 3.6e9 AS max_wait_hours
FROM waits
GROUP BY ALL
