WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(fecha_corte)), max(fecha_corte), INTERVAL 1 MONTH
    ))) AS fecha
    FROM tarifas_cortes
), price_lists AS (
    SELECT DISTINCT ON (fecha, nk_id_tarifa)
        fecha, nk_id_tarifa, version_no, tipo_trafico, costo_unidad, moneda
    FROM month_ends
    JOIN refresh_dim_tarifa ON fecha BETWEEN fecha_inicio_vigencia AND fecha_fin_vigencia
    WHERE sk_tarifa <> -1
    ORDER BY version_no DESC
)
SELECT p.*, earlier.costo_unidad AS previous_cost
FROM price_lists p LEFT JOIN price_lists earlier ON earlier.nk_id_tarifa = p.nk_id_tarifa
    AND last_day(earlier.fecha + 1) = p.fecha
