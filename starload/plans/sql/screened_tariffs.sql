-- Today's tariffs (without an extract day) and all archived ones, each with its outcome.
WITH extracts AS (
    SELECT *, NULL::DATE AS fecha_corte, true AS seeding FROM tarifas
    UNION ALL BY NAME
    SELECT *, fecha_corte = min(fecha_corte) OVER () AS seeding FROM tarifas_cortes
), prepared AS (
    SELECT fecha_corte, id_tarifa AS nk_id_tarifa,
        CASE cleaned(tipo_trafico)
            WHEN 'GPRS' THEN 'GPRS - DATOS MÓVILES'
            WHEN 'PORTAL' THEN 'PORTAL - VOZ'
            WHEN 'CAMEL' THEN 'CAMEL - EVENTOS'
            ELSE cleaned(tipo_trafico)
        END AS tipo_trafico,
        round(costo_unidad, 4) AS cost,
        coalesce(cleaned(moneda), 'USD') AS moneda,
        if(seeding, fecha_inicio_vigencia, fecha_corte) AS fecha_inicio_vigencia,
        coalesce(if(seeding, fecha_fin_vigencia, NULL), DATE '2999-12-31') AS fecha_fin_vigencia
    FROM extracts
)
SELECT *, try_cast(cost AS DECIMAL(10, 4)) AS costo_unidad, CASE
    WHEN nk_id_tarifa = -1 THEN 'reserved_id'
    WHEN tipo_trafico IS NULL OR cost IS NULL OR fecha_inicio_vigencia IS NULL THEN 'missing'
    WHEN length(tipo_trafico) > 30 OR length(moneda) > 3 THEN 'too_long'
    WHEN abs(cost) >= 1000000 THEN 'overflow'
    ELSE 'accepted'
END AS outcome
FROM prepared
