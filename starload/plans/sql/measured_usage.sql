SELECT *,
    coalesce(if(service = 'GPRS', quantity, 0), 0)::DECIMAL(12, 2) AS volumen_kb,
    coalesce(if(service = 'PORTAL', quantity, 0), 0)::DECIMAL(8, 2) AS duracion_min,
    coalesce(monto_sdr, 0)::DECIMAL(10, 4) AS sdr,
    coalesce(monto_local_usd, 0)::DECIMAL(10, 4) AS usd,
    if(service = 'CAMEL', 1, 0) AS cantidad_eventos
FROM all_usage
