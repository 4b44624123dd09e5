WITH files AS (
    SELECT coalesce(cleaned(id_operador), 'N/A') AS partner, fecha_creacion AS created,
        cleaned(estado_envio) <> 'ENV' AS failed, monto_total_sdr AS sdr
    FROM byte_envio_tap_log
    WHERE in_calendar(fecha_creacion) AND cleaned(estado_envio) IN ('ENV', 'ERR', 'RECH')
), streaks AS (
    SELECT partner AS id_operador, min(created) AS first_created, max(created) AS last_created,
        count(*) AS failures, money(sdr) AS monto_total_sdr
    FROM (
        SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY partner ORDER BY created, failed)
            AS successes
        FROM files
    )
    WHERE failed GROUP BY partner, successes HAVING count(*) >= 3
)
SELECT *, (
    SELECT min(created) FROM files
    WHERE partner = id_operador AND NOT failed AND created > last_created
) AS recovered_at
FROM streaks
