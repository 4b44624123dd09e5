WITH rates AS (
    SELECT *, fecha_desde::DATE AS since, fecha_hasta::DATE AS until
    FROM load_dim_tasa_cambio WHERE sk_tasa <> -1 AND fecha_desde <= fecha_hasta
), cuts AS (
    SELECT DISTINCT moneda_origen AS origin, moneda_destino AS destination,
        unnest([since, until + 1]) AS cut
    FROM rates
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY origin, destination ORDER BY cut) - 1 AS ends, (
        SELECT coalesce(max(nk_id_tasa), -1) FROM rates
        WHERE moneda_origen = origin AND moneda_destino = destination
            AND cut BETWEEN since AND until
    ) AS winner
    FROM cuts
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY cut)
        - row_number() OVER (PARTITION BY origin, destination, winner ORDER BY cut) AS island
    FROM pieces WHERE ends IS NOT NULL
)
SELECT origin AS moneda_origen, destination AS moneda_destino, min(cut) AS first_day,
    max(ends) AS last_day, winner AS nk_id_tasa, max(factor_cambio) AS factor_cambio
FROM islands LEFT JOIN rates ON rates.nk_id_tasa = winner
GROUP BY origin, destination, winner, island
