WITH uncut AS (
    SELECT nk_id_tasa, m.moneda_destino, m.factor_cambio, s.fecha_desde,
        coalesce(s.fecha_hasta, TIMESTAMP '2999-12-31') AS fecha_hasta
    FROM load_dim_tasa_cambio m JOIN tasa_de_cambio s ON s.id_tasa = m.nk_id_tasa
    WHERE m.moneda_origen = 'SDR' AND m.moneda_destino <> 'SDR'
), priced AS (
    SELECT u.*, t.moneda
    FROM all_usage u LEFT JOIN (FROM load_dim_tarifa WHERE sk_tarifa > 0) t
        ON t.nk_id_tarifa = u.id_tarifa_aplicada
), rated AS (
    SELECT *,
        (SELECT max(nk_id_tasa) FROM uncut WHERE moneda_destino = moneda
            AND fecha_transaccion BETWEEN fecha_desde AND fecha_hasta) AS holding,
        (SELECT max({since: fecha_desde, id: nk_id_tasa}).id FROM uncut
            WHERE moneda_destino = moneda AND fecha_desde <= fecha_transaccion) AS latest
    FROM priced
)
SELECT service, id_operador, fecha_transaccion, monto_sdr, moneda, CASE
        WHEN moneda IS NULL THEN 'no_tariff'
        WHEN moneda = 'SDR' THEN 'same_currency'
        WHEN holding IS NOT NULL THEN 'in_force'
        WHEN latest IS NOT NULL THEN 'last_quote'
        ELSE 'no_rate'
    END AS rate_rule,
    nk_id_tasa, factor_cambio, fecha_desde AS quoted_at,
    if(moneda = 'SDR', monto_sdr, round(monto_sdr::DECIMAL(24, 4) * factor_cambio, 4))
        ::DECIMAL(38, 4) AS converted_amount
FROM rated LEFT JOIN uncut ON nk_id_tasa = coalesce(holding, latest)
