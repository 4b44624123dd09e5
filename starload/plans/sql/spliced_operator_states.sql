-- The history is built from nothing after every arrival. Keys, and since when, are left out.
WITH arrivals AS (
    SELECT fecha_corte, row_number() OVER (ORDER BY place % 2 DESC, if(place % 2, place, -place))
        AS arrival
    FROM (
        SELECT fecha_corte, row_number() OVER (ORDER BY fecha_corte) AS place
        FROM operadores_cortes GROUP BY fecha_corte
    )
), openings AS (
    SELECT moment.arrival, s.*
    FROM arrivals moment
    JOIN arrivals known ON known.arrival <= moment.arrival
    JOIN screened_operators s ON s.fecha_corte = known.fecha_corte AND outcome = 'accepted'
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY moment.arrival, nk_id_operador ORDER BY s.fecha_corte)
), histories AS (
    SELECT arrival, nk_id_operador, nombre_operador, status, nk_id_pais, nombre_pais,
        prefijo_telefonico, if(seeding, DATE '1900-01-01', fecha_corte) AS fecha_inicio_vigencia,
        coalesce(
            lead(fecha_corte) OVER (PARTITION BY arrival, nk_id_operador ORDER BY fecha_corte) - 1,
            DATE '2999-12-31'
        ) AS fecha_fin_vigencia
    FROM openings
    UNION ALL BY NAME
    SELECT arrival, o.* EXCLUDE (sk_operador)
    FROM arrivals JOIN load_dim_operador o ON sk_operador = -1
)
SELECT * EXCLUDE (stretch) FROM (
    SELECT * EXCLUDE (arrival),
        min(arrival)::INTEGER AS known_from, max(arrival)::INTEGER AS known_to
    FROM (
        SELECT *, arrival - row_number() OVER (
            PARTITION BY nk_id_operador, nombre_operador, status, nk_id_pais, nombre_pais,
                prefijo_telefonico, fecha_inicio_vigencia, fecha_fin_vigencia
            ORDER BY arrival
        ) AS stretch
        FROM histories
    )
    GROUP BY ALL
)
