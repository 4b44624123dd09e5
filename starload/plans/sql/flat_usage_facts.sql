-- The usage facts with their members' attributes, without their ids.
SELECT coalesce(try_strptime(sk_fecha::VARCHAR, '%Y%m%d')::DATE, DATE '1900-01-01') AS fecha,
    month_key(fecha) AS anio_mes, isodow(fecha) > 5 AS es_fin_semana,
    nk_id_operador, nombre_operador, status, nk_id_pais, nombre_pais,
    nk_id_tarifa, tipo_trafico, costo_unidad, moneda, nk_id_tasa, moneda_destino, factor_cambio,
    volumen_kb, duracion_min, monto_sdr, monto_local_usd, cantidad_eventos
FROM usage_facts
JOIN load_dim_operador USING (nk_id_operador)
JOIN load_dim_tarifa USING (nk_id_tarifa)
JOIN load_dim_tasa_cambio USING (nk_id_tasa)
