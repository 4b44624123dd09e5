SELECT service, partner AS id_operador, fecha_transaccion, nk_id_tarifa, version_no, quantity,
    monto_sdr, round(quantity::DECIMAL(24, 2) * costo_unidad, 4)::DECIMAL(38, 4) AS expected_sdr,
    (monto_sdr - expected_sdr)::DECIMAL(38, 4) AS difference_sdr
FROM dated_usage u JOIN refresh_dim_tarifa t ON t.nk_id_tarifa = u.id_tarifa_aplicada
WHERE moneda = 'SDR' AND sk_tarifa <> -1 AND abs(difference_sdr) > 0.01 AND version_no = (
    SELECT max(v.version_no) FROM refresh_dim_tarifa v WHERE v.nk_id_tarifa = u.id_tarifa_aplicada
        AND u.fecha BETWEEN v.fecha_inicio_vigencia AND v.fecha_fin_vigencia
)
