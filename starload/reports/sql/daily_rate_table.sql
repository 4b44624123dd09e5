WITH quotes AS (
    SELECT DISTINCT ON (moneda_origen, moneda_destino, fecha_desde) *, fecha_desde::DATE AS since
    FROM load_dim_tasa_cambio WHERE sk_tasa <> -1 ORDER BY nk_id_tasa DESC
), every_day AS (
    SELECT moneda_origen AS origin, moneda_destino AS destination, unnest(
        generate_series(min(since), (SELECT max(since) FROM quotes), INTERVAL 1 DAY)
    )::DATE AS fecha
    FROM quotes GROUP BY moneda_origen, moneda_destino
)
SELECT moneda_origen, moneda_destino, fecha, nk_id_tasa, factor_cambio,
    (fecha - since)::INTEGER AS age_days,
    factor_cambio - lag(factor_cambio) OVER (PARTITION BY origin, destination ORDER BY fecha)
        AS day_change
FROM every_day
ASOF JOIN quotes ON origin = moneda_origen AND destination = moneda_destino AND fecha >= since
