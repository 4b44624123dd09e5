SELECT nk_id_operador, anio_mes,
    count(*) FILTER (is_old) AS old_files, count(*) FILTER (NOT is_old) AS new_files,
    sum(if(is_old, sdr, 0)) AS old_sdr, sum(if(is_old, 0, sdr)) AS new_sdr,
    sum(if(is_old, attempts, 0))::BIGINT AS old_attempts,
    sum(if(is_old, 0, attempts))::BIGINT AS new_attempts
FROM (
    SELECT true, nk_id_operador, sk_fecha // 100, monto_total_sdr, intento_transmision
    FROM legacy_transmission_facts
    UNION ALL
    SELECT false, nk_id_operador, greatest(sk_fecha_creacion // 100, 190001), monto_total_sdr,
        intento_transmision
    FROM transmission_facts
) sides (is_old, nk_id_operador, anio_mes, sdr, attempts)
GROUP BY ALL
HAVING old_files <> new_files OR old_sdr <> new_sdr OR old_attempts <> new_attempts
