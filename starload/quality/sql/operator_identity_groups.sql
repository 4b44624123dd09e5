WITH RECURSIVE traits AS (
    SELECT DISTINCT id_operador, [cleaned(id_operador)] AS trait FROM operadores_cortes
    UNION
    SELECT id_operador, [nombre_operador, id_pais] FROM operator_sightings
    WHERE nombre_operador <> '' AND id_pais <> ''
), reach (id_operador, other) AS (
    SELECT id_operador, id_operador FROM traits
    UNION
    SELECT reach.id_operador, b.id_operador
    FROM reach JOIN traits a ON a.id_operador = reach.other JOIN traits b ON b.trait = a.trait
)
SELECT id_operador, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach
GROUP BY ALL
