WITH sightings AS (
    SELECT * FROM screened_tariffs WHERE fecha_corte IS NOT NULL AND outcome = 'accepted'
), openings AS (
    SELECT s.*
    FROM sightings s ASOF LEFT JOIN sightings earlier
        ON s.nk_id_tarifa = earlier.nk_id_tarifa AND s.fecha_corte > earlier.fecha_corte
    WHERE earlier.fecha_fin_vigencia IS DISTINCT FROM DATE '2999-12-31'
        OR s.costo_unidad <> earlier.costo_unidad OR s.tipo_trafico <> earlier.tipo_trafico
)
SELECT row_number() OVER (ORDER BY fecha_corte, nk_id_tarifa) AS sk_tarifa, nk_id_tarifa,
    (row_number() OVER life)::INTEGER AS version_no,
    tipo_trafico, costo_unidad, moneda, fecha_inicio_vigencia,
    coalesce(
        if(fecha_fin_vigencia = DATE '2999-12-31', lead(fecha_corte) OVER life - 1, NULL),
        fecha_fin_vigencia
    ) AS fecha_fin_vigencia
FROM openings
WINDOW life AS (PARTITION BY nk_id_tarifa ORDER BY fecha_corte)
UNION ALL BY NAME
SELECT *, 1 AS version_no FROM load_dim_tarifa WHERE sk_tarifa = -1
