SELECT date_trunc('hour', fecha_transaccion) AS hour_start,
    coalesce(nk_id_pais, 'N/A') AS nk_id_pais, service, count(*) AS records,
    coalesce(sum(quantity), 0) AS quantity, money(monto_sdr) AS monto_sdr
FROM all_usage LEFT JOIN load_dim_operador ON nk_id_operador = clean_id
WHERE fecha_registro
    BETWEEN fecha_transaccion - INTERVAL 1 HOUR AND fecha_transaccion + INTERVAL 72 HOUR
GROUP BY ALL
