WITH quotes AS (
    SELECT fecha_desde, arg_max(factor_cambio, nk_id_tasa)::DECIMAL(24, 6) AS factor
    FROM load_dim_tasa_cambio WHERE (moneda_origen, moneda_destino) = ('SDR', 'USD') GROUP BY ALL
), converted AS (
    SELECT *, round(monto_sdr * factor, 4) AS expected
    FROM dated_usage ASOF JOIN quotes ON fecha_transaccion >= fecha_desde
    WHERE monto_sdr IS NOT NULL AND monto_local_usd IS NOT NULL
)
SELECT partner AS id_operador, anio_mes, count(*) AS compared,
    count(*) FILTER (abs(monto_local_usd - expected) > greatest(0.01, abs(expected) * 0.01))
        AS mismatched,
    money(monto_local_usd) AS recorded_usd, money(expected) AS expected_usd
FROM converted
GROUP BY ALL
