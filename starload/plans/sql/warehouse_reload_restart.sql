WITH seeds (table_name, members) AS (
    SELECT 'dim_operador', count(*) FROM screened_operators
    WHERE outcome = 'accepted' AND fecha_corte = (SELECT min(fecha_corte) FROM operadores_cortes)
    UNION ALL
    SELECT 'dim_tarifa', count(*) FROM screened_tariffs
    WHERE outcome = 'accepted' AND fecha_corte = (SELECT min(fecha_corte) FROM tarifas_cortes)
    UNION ALL
    SELECT 'dim_tasa_cambio', count(*) FROM screened_rates
    WHERE outcome = 'accepted'
        AND fecha_corte = (SELECT min(fecha_corte) FROM tasa_de_cambio_cortes)
), earlier (table_name, stored_rows, max_key, total_sdr) AS (
    SELECT table_name, members + 1, if(members = 0, -1, members), NULL FROM seeds
    UNION ALL
    SELECT name, count(sdr), nullif(count(sdr), 0), money(sdr)
    FROM (VALUES ('fact_roaming'), ('fact_envio_tap')) facts (name)
    LEFT JOIN fact_candidates ON table_name = name AND fit_at_first AND arrived < DATE '2024-01-16'
    GROUP BY name
)
SELECT unnest(['before', 'stopped']) AS moment, * FROM earlier
UNION ALL
SELECT 'after', table_name, stored_rows, max_key, total_sdr
FROM warehouse_full_load WHERE table_name <> 'dim_tiempo'
