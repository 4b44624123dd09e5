SELECT row_number() OVER (ORDER BY nk_id_tasa) AS sk_tasa, nk_id_tasa, moneda_origen,
    moneda_destino, factor_cambio, fecha_desde, fecha_hasta
FROM screened_rates
WHERE fecha_corte IS NULL AND outcome = 'accepted'
UNION ALL
SELECT -1, -1, 'N/A', 'N/A', 1.0, TIMESTAMP '1900-01-01', TIMESTAMP '2999-12-31'
