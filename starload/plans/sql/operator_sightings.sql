-- Cleaned archive rows, with the number of their extract.
SELECT id_operador, fecha_corte, dense_rank() OVER (ORDER BY fecha_corte) AS extract_no,
    cleaned(nombre_operador) AS nombre_operador, cleaned(status) AS status,
    cleaned(id_pais) AS id_pais
FROM operadores_cortes
