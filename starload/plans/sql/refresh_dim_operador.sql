WITH sightings AS (
    SELECT * FROM screened_operators WHERE fecha_corte IS NOT NULL AND outcome = 'accepted'
), openings AS (
    SELECT s.*
    FROM sightings s ASOF LEFT JOIN sightings earlier
        ON s.nk_id_operador = earlier.nk_id_operador AND s.fecha_corte > earlier.fecha_corte
    WHERE s.status IS DISTINCT FROM earlier.status
)
SELECT row_number() OVER (ORDER BY fecha_corte, nk_id_operador) AS sk_operador, nk_id_operador,
    (row_number() OVER life)::INTEGER AS version_no,
    nombre_operador, status, nk_id_pais, nombre_pais, prefijo_telefonico,
    if(seeding, DATE '1900-01-01', fecha_corte) AS fecha_inicio_vigencia,
    coalesce(lead(fecha_corte) OVER life - 1, DATE '2999-12-31') AS fecha_fin_vigencia
FROM openings
WINDOW life AS (PARTITION BY nk_id_operador ORDER BY fecha_corte)
UNION ALL BY NAME
SELECT *, 1 AS version_no FROM load_dim_operador WHERE sk_operador = -1
