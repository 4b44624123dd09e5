WITH rated AS (
    SELECT *, if(moneda = 'SDR', 1, (
        SELECT arg_max(r.factor_cambio, (r.fecha_desde, r.nk_id_tasa)) FROM load_dim_tasa_cambio r
        WHERE r.moneda_origen = 'SDR' AND r.moneda_destino = moneda AND r.fecha_desde <= fecha
    ))::DECIMAL(24, 6) AS factor
    FROM described_usage WHERE fecha IS NOT NULL
)
SELECT anio_mes, nk_id_operador, moneda, count(*) AS records, money(monto_sdr) AS monto_sdr,
    count(*) - count(factor) AS unconverted,
    sum(round(monto_sdr * factor, 4))::DECIMAL(38, 4) AS converted_amount
FROM rated
GROUP BY ALL
