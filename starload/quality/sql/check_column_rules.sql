WITH tallies (table_name, checked_rows, findings) AS (
    SELECT 'dim_operador', count(*), MAP {
        'nk_id_operador too_long': count(*) FILTER (length(nk_id_operador) > 10),
        'nombre_operador too_long': count(*) FILTER (length(nombre_operador) > 100),
        'status too_long': count(*) FILTER (length(status) > 20),
        'nk_id_pais too_long': count(*) FILTER (length(nk_id_pais) > 5),
        'nombre_pais too_long': count(*) FILTER (length(nombre_pais) > 100),
        'prefijo_telefonico too_long': count(*) FILTER (length(prefijo_telefonico) > 10)
    } FROM screened_operators WHERE fecha_corte IS NULL
    UNION ALL
    SELECT 'dim_tarifa', count(*), MAP {
        'tipo_trafico too_long': count(*) FILTER (length(tipo_trafico) > 30),
        'moneda too_long': count(*) FILTER (length(moneda) > 3),
        'tipo_trafico missing': count(*) - count(tipo_trafico),
        'costo_unidad missing': count(*) - count(cost),
        'fecha_inicio_vigencia missing': count(*) - count(fecha_inicio_vigencia),
        'costo_unidad overflow': count(cost) - count(costo_unidad)
    } FROM screened_tariffs WHERE fecha_corte IS NULL
    UNION ALL
    SELECT 'dim_tasa_cambio', count(*), MAP {
        'moneda_origen too_long': count(*) FILTER (length(moneda_origen) > 3),
        'moneda_destino too_long': count(*) FILTER (length(moneda_destino) > 3),
        'factor_cambio missing': count(*) - count(factor),
        'fecha_desde missing': count(*) - count(fecha_desde),
        'factor_cambio overflow': count(factor) - count(factor_cambio)
    } FROM screened_rates WHERE fecha_corte IS NULL
    UNION ALL
    SELECT 'fact_envio_tap', count(*), MAP {'estado_envio too_long': count(*) FILTER (too_long)}
    FROM screened_transmissions
)
SELECT table_name, split_part(finding.key, ' ', 1) AS column_name,
    split_part(finding.key, ' ', 2) AS rule, checked_rows, finding.value AS violations
FROM (SELECT *, unnest(map_entries(findings)) AS finding FROM tallies)
