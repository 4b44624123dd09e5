WITH figures (table_name, stored_rows, max_key, unknown_key_rows, total_sdr) AS (
    SELECT 'dim_tiempo', DATE '2031-01-01' - DATE '2020-01-01' + 1, 20301231, NULL, NULL
    UNION ALL
    SELECT 'dim_operador', count(*), max(sk_operador), NULL, NULL FROM load_dim_operador
    UNION ALL
    SELECT 'dim_tarifa', count(*), max(sk_tarifa), NULL, NULL FROM load_dim_tarifa
    UNION ALL
    SELECT 'dim_tasa_cambio', count(*), max(sk_tasa), NULL, NULL FROM load_dim_tasa_cambio
    UNION ALL
    SELECT 'fact_roaming', count(*), nullif(count(*), 0),
        count(*) FILTER (nk_id_operador = 'N/A' OR -1 IN (sk_fecha, nk_id_tarifa, nk_id_tasa)),
        money(monto_sdr)
    FROM usage_facts
    UNION ALL
    SELECT 'fact_envio_tap', count(*), nullif(count(*), 0),
        count(*) FILTER (nk_id_operador = 'N/A' OR -1 IN (sk_fecha_creacion, sk_fecha_envio)),
        money(monto_total_sdr)
    FROM transmission_facts
)
SELECT table_name, stored_rows,
    (SELECT coalesce(sum(source_rows), 0)::BIGINT FROM warehouse_strict_load s
        WHERE s.table_name = figures.table_name AND outcome <> 'accepted') AS rejected_rows,
    max_key, unknown_key_rows, total_sdr
FROM figures
