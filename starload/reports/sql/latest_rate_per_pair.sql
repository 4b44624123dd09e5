WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fecha_corte, moneda_origen, moneda_destino
        ORDER BY fecha_desde DESC NULLS FIRST, id_tasa DESC
    ) AS place, fecha_corte > min(fecha_corte) OVER () AND NOT EXISTS (
        SELECT 1 FROM tasa_de_cambio_cortes e
        WHERE e.id_tasa = t.id_tasa AND e.fecha_corte < t.fecha_corte
    ) AS is_new
    FROM tasa_de_cambio_cortes t
)
SELECT fecha_corte, * EXCLUDE (fecha_corte, place, is_new),
    count(*) FILTER (is_new AND place > 1)
        OVER (PARTITION BY fecha_corte, moneda_origen, moneda_destino) AS passed_over
FROM ranked
QUALIFY place = 1
