WITH rated AS (
    SELECT *, coalesce((
        SELECT arg_max(nk_id_tasa, (fecha_desde, nk_id_tasa)) FROM load_dim_tasa_cambio
        WHERE moneda_origen = 'SDR' AND fecha_desde <= fecha
    ), -1) AS asof_rate, coalesce((
        SELECT max(nk_id_tasa) FROM load_dim_tasa_cambio
        WHERE moneda_origen = 'SDR' AND moneda_destino = 'USD'
            AND fecha_transaccion BETWEEN fecha_desde AND fecha_hasta
    ), -1) AS interval_rate
    FROM dated_usage
)
SELECT fecha, asof_rate, interval_rate, asof_rate = interval_rate AS agree, count(*) AS records,
    money(monto_sdr) AS monto_sdr
FROM rated
GROUP BY ALL
