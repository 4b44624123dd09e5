SELECT table_name, outcome, count(*) AS source_rows,
    bool_and(outcome = 'accepted') OVER () AS written
FROM (
    SELECT 'dim_operador' AS table_name, outcome FROM screened_operators WHERE fecha_corte IS NULL
    UNION ALL
    SELECT 'dim_tarifa', outcome FROM screened_tariffs WHERE fecha_corte IS NULL
    UNION ALL
    SELECT 'dim_tasa_cambio', outcome FROM screened_rates WHERE fecha_corte IS NULL
    UNION ALL
    SELECT 'fact_roaming', if(NOT in_calendar(fecha_transaccion), 'off_calendar', 'accepted')
    FROM all_usage
    UNION ALL
    SELECT 'fact_envio_tap', if(too_long, 'too_long', if(well_dated, 'accepted', 'off_calendar'))
    FROM screened_transmissions
)
GROUP BY table_name, outcome
