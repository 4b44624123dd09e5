SELECT row_number() OVER (ORDER BY nk_id_tarifa) AS sk_tarifa, nk_id_tarifa, tipo_trafico,
    costo_unidad, moneda, fecha_inicio_vigencia, fecha_fin_vigencia
FROM screened_tariffs
WHERE fecha_corte IS NULL AND outcome = 'accepted'
UNION ALL
SELECT -1, -1, 'N/A', 0.0, 'N/A', DATE '1900-01-01', DATE '2999-12-31'
