SELECT anio_mes, count(*) FILTER (is_first) AS records, count(*) AS joined_rows,
    coalesce(sum(monto_sdr) FILTER (is_first), 0) AS monto_sdr, money(monto_sdr) AS joined_sdr
FROM (
    SELECT u.*, coalesce(o.version_no, 1) = 1 AND coalesce(t.version_no, 1) = 1 AS is_first
    FROM dated_usage u
    LEFT JOIN refresh_dim_operador o ON o.nk_id_operador = u.id_operador
    LEFT JOIN refresh_dim_tarifa t ON t.nk_id_tarifa = u.id_tarifa_aplicada
)
GROUP BY ALL
