SELECT row_number() OVER (ORDER BY nk_id_operador) AS sk_operador, nk_id_operador, nombre_operador,
    status, nk_id_pais, nombre_pais, prefijo_telefonico,
    DATE '1900-01-01' AS fecha_inicio_vigencia, DATE '2999-12-31' AS fecha_fin_vigencia
FROM screened_operators
WHERE fecha_corte IS NULL AND outcome = 'accepted'
UNION ALL
SELECT -1, 'N/A', 'DESCONOCIDO', 'N/A', 'N/A', 'DESCONOCIDO', 'N/A',
    DATE '1900-01-01', DATE '2999-12-31'
