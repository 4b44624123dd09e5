-- Usage facts with the attributes of their members.
SELECT f.*, try_strptime(nullif(sk_fecha, -1)::VARCHAR, '%Y%m%d')::DATE AS fecha,
    greatest(sk_fecha // 100, 190001) AS anio_mes,
    nombre_operador, nk_id_pais, nombre_pais, tipo_trafico, moneda
FROM usage_facts f
JOIN load_dim_operador USING (nk_id_operador)
JOIN load_dim_tarifa USING (nk_id_tarifa)
