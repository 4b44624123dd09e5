SELECT 'fact_roaming' AS table_name, count(*) AS stored_rows, min(1::BIGINT) AS min_key,
    nullif(count(*), 0) AS max_key,
    count(*) FILTER (sk_fecha = 19000101 OR nk_id_operador = 'N/A' OR nk_id_tarifa = -1)
        AS unknown_key_rows,
    money(monto_sdr) AS total_sdr
FROM legacy_usage_facts
UNION ALL
SELECT 'fact_envio_tap', count(*), min(1), nullif(count(*), 0),
    count(*) FILTER (nk_id_operador = 'N/A' OR estado_envio = 'DESCONOCIDO'), money(monto_total_sdr)
FROM legacy_transmission_facts
UNION ALL
SELECT 'dim_estado_envio', count(*), -1, max(sk_estado_envio), NULL, NULL
FROM legacy_dim_estado_envio
UNION ALL
SELECT 'dim_operador', count(*), -1, max(sk_operador), NULL, NULL FROM legacy_dim_operador
UNION ALL
SELECT 'dim_tarifa', count(*), -1, max(sk_tarifa), NULL, NULL FROM legacy_dim_tarifa
UNION ALL
SELECT 'dim_servicio', 4, -1, 3, NULL, NULL
UNION ALL
SELECT 'dim_tiempo', DATE '2031-01-01' - DATE '2020-01-01' + 1, 19000101, 20301231, NULL, NULL
