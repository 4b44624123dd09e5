WITH islands AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY id_operador, nombre_operador, status, id_pais ORDER BY extract_no
    ) AS island
    FROM operator_sightings
), runs AS (
    SELECT id_operador, nombre_operador, status, id_pais, island,
        min(fecha_corte) AS valid_from, max(fecha_corte) AS last_seen
    FROM islands GROUP BY ALL
)
SELECT id_operador,
    (row_number() OVER (PARTITION BY id_operador ORDER BY valid_from))::INTEGER AS version_no,
    nombre_operador, status, id_pais, valid_from,
    coalesce(
        (SELECT min(fecha_corte) - 1 FROM operadores_cortes WHERE fecha_corte > last_seen),
        DATE '2999-12-31'
    ) AS valid_to
FROM runs
