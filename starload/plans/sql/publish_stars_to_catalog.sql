WITH facts (model, table_name, date_key, nk_id_operador, is_unknown, sdr) AS (
    SELECT 'v2', 'fact_roaming', sk_fecha, nk_id_operador,
        -1 IN (sk_fecha, nk_id_tarifa, nk_id_tasa), monto_sdr
    FROM usage_facts
    UNION ALL
    SELECT 'v2', 'fact_envio_tap', sk_fecha_creacion, nk_id_operador,
        -1 IN (sk_fecha_creacion, sk_fecha_envio), monto_total_sdr
    FROM transmission_facts
    UNION ALL
    SELECT 'v1', 'fact_roaming', sk_fecha, nk_id_operador,
        sk_fecha = 19000101 OR nk_id_tarifa = -1, monto_sdr
    FROM legacy_usage_facts
    UNION ALL
    SELECT 'v1', 'fact_envio_tap', sk_fecha, nk_id_operador,
        estado_envio = 'DESCONOCIDO', monto_total_sdr
    FROM legacy_transmission_facts
)
SELECT model, table_name, date_key, count(*) AS stored_rows,
    count(DISTINCT nk_id_operador) AS operators,
    count(*) FILTER (is_unknown OR nk_id_operador = 'N/A') AS unknown_key_rows,
    money(sdr) AS total_sdr
FROM facts GROUP BY model, table_name, date_key
UNION ALL
SELECT 'v2', table_name, 0, stored_rows, NULL, NULL, NULL
FROM warehouse_full_load WHERE table_name LIKE 'dim%'
UNION ALL
SELECT 'v1', table_name, 0, stored_rows, NULL, NULL, NULL
FROM legacy_warehouse_load WHERE table_name LIKE 'dim%'
