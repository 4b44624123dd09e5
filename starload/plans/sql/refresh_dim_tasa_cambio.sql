WITH sightings AS (
    SELECT * FROM screened_rates WHERE fecha_corte IS NOT NULL AND outcome = 'accepted'
), openings AS (
    SELECT s.*
    FROM sightings s ASOF LEFT JOIN sightings earlier
        ON s.nk_id_tasa = earlier.nk_id_tasa AND s.fecha_corte > earlier.fecha_corte
    WHERE earlier.fecha_hasta IS DISTINCT FROM TIMESTAMP '2999-12-31'
        OR s.factor_cambio <> earlier.factor_cambio
)
SELECT row_number() OVER (ORDER BY fecha_corte, nk_id_tasa) AS sk_tasa, nk_id_tasa,
    (row_number() OVER life)::INTEGER AS version_no,
    moneda_origen, moneda_destino, factor_cambio, fecha_desde,
    coalesce(
        if(fecha_hasta = TIMESTAMP '2999-12-31', lead(fecha_corte) OVER life - 1, NULL), fecha_hasta
    ) AS fecha_hasta
FROM openings
WINDOW life AS (PARTITION BY nk_id_tasa ORDER BY fecha_corte)
UNION ALL BY NAME
SELECT *, 1 AS version_no FROM load_dim_tasa_cambio WHERE sk_tasa = -1
