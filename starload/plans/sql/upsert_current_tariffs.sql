WITH sightings AS (
    SELECT *, {
        kind: tipo_trafico, cost: costo_unidad, currency: moneda,
        since: fecha_inicio_vigencia, until: fecha_fin_vigencia
    } AS state
    FROM tarifas_cortes
), lives AS (
    SELECT s.id_tarifa, min(s.fecha_corte) AS first_seen, max(s.fecha_corte) AS last_seen,
        count(earlier.id_tarifa) FILTER (s.state IS DISTINCT FROM earlier.state) AS updates
    FROM sightings s ASOF LEFT JOIN sightings earlier
        ON s.id_tarifa = earlier.id_tarifa AND s.fecha_corte > earlier.fecha_corte
    GROUP BY ALL
)
SELECT t.* EXCLUDE (fecha_corte), first_seen, last_seen,
    last_seen < max(last_seen) OVER () AS is_removed, updates::INTEGER AS updates
FROM lives JOIN tarifas_cortes t ON t.id_tarifa = lives.id_tarifa AND t.fecha_corte = last_seen
