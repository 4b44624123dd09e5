WITH prepared AS (
    SELECT o.id_operador AS raw_id, cleaned(o.id_operador) AS nk_id_operador,
        coalesce(o.nombre_operador, 'Desconocido') AS nombre_operador,
        coalesce(cleaned(o.status), 'INACTIVO') AS status,
        coalesce(cleaned(o.id_pais), 'N/D') AS nk_id_pais,
        coalesce(p.nombre_pais, 'Desconocido') AS nombre_pais,
        coalesce(p.prefijo_telefonico, 'N/A') AS prefijo_telefonico
    FROM operadores o LEFT JOIN pais p USING (id_pais)
), kept AS (
    SELECT DISTINCT ON (nk_id_operador) * EXCLUDE (raw_id)
    FROM prepared
    WHERE nk_id_operador <> 'N/A' AND length(nk_id_pais) <= 5
        AND greatest(length(nk_id_operador), length(status), length(prefijo_telefonico)) <= 10
        AND greatest(length(nombre_operador), length(nombre_pais)) <= 100
    ORDER BY raw_id
)
SELECT row_number() OVER (ORDER BY nk_id_operador) AS sk_operador, * FROM kept
UNION ALL
SELECT * EXCLUDE (fecha_inicio_vigencia, fecha_fin_vigencia)
FROM load_dim_operador WHERE sk_operador = -1
