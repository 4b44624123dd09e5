-- Today's operators (without an extract day) and all archived ones, each with its outcome.
WITH extracts AS (
    SELECT *, NULL::DATE AS fecha_corte, true AS seeding FROM operadores
    UNION ALL BY NAME
    SELECT *, fecha_corte = min(fecha_corte) OVER () AS seeding FROM operadores_cortes
), prepared AS (
    SELECT fecha_corte, seeding, o.id_operador AS raw_id,
        cleaned(o.id_operador) AS nk_id_operador,
        coalesce(cleaned(o.nombre_operador), 'OPERADOR DESCONOCIDO') AS nombre_operador,
        coalesce(cleaned(o.status), 'DESCONOCIDO') AS status,
        coalesce(cleaned(o.id_pais), 'N/D') AS nk_id_pais,
        coalesce(cleaned(p.nombre_pais), 'PAÍS DESCONOCIDO') AS nombre_pais,
        coalesce(if(seeding, trimmed(p.prefijo_telefonico), cleaned(p.prefijo_telefonico)), '000')
            AS prefijo_telefonico
    FROM extracts o LEFT JOIN pais p ON p.id_pais = o.id_pais
), tested AS (
    SELECT *, CASE
        WHEN nk_id_operador = 'N/A' THEN 'reserved_id'
        WHEN length(nk_id_operador) > 10 OR length(nombre_operador) > 100 OR length(status) > 20
            OR length(nk_id_pais) > 5 OR length(nombre_pais) > 100
            OR length(prefijo_telefonico) > 10 THEN 'too_long'
    END AS fault
    FROM prepared
)
SELECT *, coalesce(fault, if(
    raw_id = min(raw_id) OVER (PARTITION BY fecha_corte, nk_id_operador, fault),
    'accepted', 'duplicate_key'
)) AS outcome
FROM tested
