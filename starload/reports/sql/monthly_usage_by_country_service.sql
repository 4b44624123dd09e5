SELECT anio_mes, nk_id_pais, nombre_pais, tipo_trafico, count(*) AS records,
    count(DISTINCT nk_id_operador) AS operators,
    sum(volumen_kb) AS volumen_kb, sum(duracion_min) AS duracion_min,
    money(monto_sdr) AS monto_sdr, money(monto_local_usd) AS monto_local_usd,
    sum(cantidad_eventos)::BIGINT AS cantidad_eventos
FROM described_usage
GROUP BY ALL
