WITH uncut AS (
    SELECT nk_id_tasa, m.factor_cambio, s.fecha_desde,
        coalesce(s.fecha_hasta, TIMESTAMP '2999-12-31') AS fecha_hasta
    FROM load_dim_tasa_cambio m JOIN tasa_de_cambio s ON s.id_tasa = m.nk_id_tasa
    WHERE m.moneda_origen = 'SDR' AND m.moneda_destino = 'USD'
), rated AS (
    SELECT *,
        (SELECT max(nk_id_tasa) FROM uncut
            WHERE fecha_transaccion BETWEEN fecha_desde AND fecha_hasta) AS holding,
        (SELECT max({since: fecha_desde, id: nk_id_tasa}).id FROM uncut
            WHERE fecha_desde <= fecha_transaccion) AS latest
    FROM all_usage
)
SELECT service, id_operador, fecha_transaccion, monto_sdr,
    coalesce(holding, -1) AS interval_rate, coalesce(latest, -1) AS asof_rate, factor_cambio,
    round(monto_sdr::DECIMAL(24, 4) * factor_cambio, 4)::DECIMAL(38, 4) AS revalued_usd,
    (revalued_usd - monto_local_usd)::DECIMAL(38, 4) AS difference_usd
FROM rated LEFT JOIN uncut ON nk_id_tasa = coalesce(holding, latest)
