WITH pairs AS (
    SELECT coalesce(b.extract_no, a.extract_no + 1) AS extract_no,
        coalesce(b.id_operador, a.id_operador) AS id_operador,
        a.status AS old_status, b.status AS new_status,
        a.id_operador IS NOT NULL AND b.id_operador IS NOT NULL AS in_both,
        in_both AND a.nombre_operador IS DISTINCT FROM b.nombre_operador AS name_changed,
        in_both AND a.id_pais IS DISTINCT FROM b.id_pais AS country_changed,
        CASE
            WHEN a.id_operador IS NULL THEN 'new'
            WHEN b.id_operador IS NULL THEN 'removed'
            WHEN a.status IS DISTINCT FROM b.status THEN 'status'
            WHEN name_changed OR country_changed THEN 'other'
        END AS change
    FROM operator_sightings a
    FULL JOIN operator_sightings b
        ON a.id_operador = b.id_operador AND a.extract_no + 1 = b.extract_no
)
SELECT fecha_corte, id_operador, change, old_status, new_status, name_changed, country_changed
FROM pairs JOIN (SELECT DISTINCT extract_no, fecha_corte FROM operator_sightings) USING (extract_no)
WHERE change IS NOT NULL AND extract_no > 1
