-- Today's rates (without an extract day) and the archived ones that a load considers.
WITH extracts AS (
    SELECT *, NULL::DATE AS fecha_corte, true AS seeding FROM tasa_de_cambio
    UNION ALL BY NAME
    SELECT *, fecha_corte = min(fecha_corte) OVER () AS seeding FROM tasa_de_cambio_cortes
), considered AS (
    SELECT * FROM extracts WHERE seeding
    UNION ALL (
        SELECT DISTINCT ON (fecha_corte, moneda_origen, moneda_destino) *
        FROM extracts WHERE NOT seeding
        ORDER BY fecha_desde DESC NULLS FIRST, id_tasa DESC
    )
), prepared AS (
    SELECT fecha_corte, id_tasa AS nk_id_tasa,
        coalesce(cleaned(moneda_origen), 'N/D') AS moneda_origen,
        coalesce(cleaned(moneda_destino), 'USD') AS moneda_destino,
        round(factor_cambio, 6) AS factor,
        if(seeding, fecha_desde::DATE, fecha_corte)::TIMESTAMP AS fecha_desde,
        coalesce(if(seeding, fecha_hasta::DATE, NULL), DATE '2999-12-31')::TIMESTAMP AS fecha_hasta
    FROM considered
)
SELECT *, try_cast(factor AS DECIMAL(12, 6)) AS factor_cambio, CASE
    WHEN nk_id_tasa = -1 THEN 'reserved_id'
    WHEN factor IS NULL OR fecha_desde IS NULL THEN 'missing'
    WHEN length(moneda_origen) > 3 OR length(moneda_destino) > 3 THEN 'too_long'
    WHEN abs(factor) >= 1000000 THEN 'overflow'
    ELSE 'accepted'
END AS outcome
FROM prepared
