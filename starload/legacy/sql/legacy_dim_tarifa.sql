WITH prepared AS (
    SELECT id_tarifa AS nk_id_tarifa,
        coalesce(CASE cleaned(tipo_trafico)
            WHEN 'GPRS' THEN 'Datos Móviles'
            WHEN 'PORTAL' THEN 'Llamadas de Voz'
            WHEN 'CAMEL' THEN 'Servicios Inteligentes'
        END, cleaned(tipo_trafico), 'N/A') AS tipo_trafico,
        try_cast(round(coalesce(costo_unidad, 0), 4) AS DECIMAL(10, 4)) AS costo_unidad,
        coalesce(CASE cleaned(moneda)
            WHEN 'EUR' THEN 'Euros'
            WHEN 'SDR' THEN 'Derechos Especiales de Giro'
        END, cleaned(moneda), 'N/A') AS moneda,
        coalesce(fecha_inicio_vigencia, DATE '1900-01-01') AS fecha_inicio_vigencia,
        coalesce(fecha_fin_vigencia, DATE '2999-12-31') AS fecha_fin_vigencia
    FROM tarifas
)
SELECT row_number() OVER (ORDER BY nk_id_tarifa) AS sk_tarifa, *
FROM prepared
WHERE nk_id_tarifa <> -1 AND costo_unidad IS NOT NULL
    AND greatest(length(tipo_trafico), length(moneda)) <= 30
UNION ALL
SELECT * FROM load_dim_tarifa WHERE sk_tarifa = -1
