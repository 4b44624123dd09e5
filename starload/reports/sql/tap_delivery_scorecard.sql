SELECT nk_id_operador, anio_mes, count(*) AS files,
    count(*) FILTER (estado_envio = 'ENV') AS sent,
    count(*) FILTER (estado_envio = 'PEN') AS pending,
    count(*) FILTER (estado_envio = 'ERR') AS failed,
    count(*) FILTER (estado_envio = 'RECH') AS rejected,
    files - sent - pending - failed - rejected AS other,
    count(*) FILTER (intento_transmision > 1) AS retried,
    sent / nullif(sent + failed + rejected, 0) AS success_rate,
    sum(if(estado_envio = 'ENV', 0, monto_total_sdr)) AS undelivered_sdr
FROM described_transmissions
GROUP BY nk_id_operador, anio_mes
