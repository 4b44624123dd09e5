-- Billing-file facts with their dates and their operator's country.
SELECT f.*, nk_id_pais, greatest(sk_fecha_creacion // 100, 190001) AS anio_mes,
    try_strptime(nullif(sk_fecha_creacion, -1)::VARCHAR, '%Y%m%d')::DATE AS created_on,
    try_strptime(nullif(sk_fecha_envio, -1)::VARCHAR, '%Y%m%d')::DATE AS sent_on
FROM transmission_facts f JOIN load_dim_operador USING (nk_id_operador)
