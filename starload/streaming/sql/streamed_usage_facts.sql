SELECT sk_fecha,
    if(by_clean_id IS NULL, 'N/A', clean_id) AS nk_id_operador,
    coalesce(by_clean_id, 1) AS operator_version,
    if(tariff IS NULL, -1, id_tarifa_aplicada) AS nk_id_tarifa,
    coalesce(tariff, 1) AS tariff_version,
    coalesce(rate.id, -1) AS nk_id_tasa, coalesce(rate.version, 1) AS rate_version,
    volumen_kb, duracion_min, sdr AS monto_sdr, usd AS monto_local_usd, cantidad_eventos
FROM versioned_usage
