SELECT v.nk_id_tarifa, v.version_no, v.fecha_inicio_vigencia AS changed_on,
    p.costo_unidad AS old_cost, v.costo_unidad AS new_cost,
    count(*) FILTER (fecha_transaccion < v.fecha_inicio_vigencia) AS records_before,
    count(*) FILTER (fecha_transaccion >= v.fecha_inicio_vigencia) AS records_after,
    coalesce(sum(monto_sdr) FILTER (fecha_transaccion < v.fecha_inicio_vigencia), 0) AS sdr_before,
    coalesce(sum(monto_sdr) FILTER (fecha_transaccion >= v.fecha_inicio_vigencia), 0) AS sdr_after
FROM refresh_dim_tarifa v
JOIN refresh_dim_tarifa p ON p.nk_id_tarifa = v.nk_id_tarifa AND p.version_no = v.version_no - 1
LEFT JOIN all_usage ON id_tarifa_aplicada = v.nk_id_tarifa
    AND fecha_transaccion::DATE - v.fecha_inicio_vigencia BETWEEN -14 AND 13
WHERE p.costo_unidad <> v.costo_unidad
GROUP BY ALL
