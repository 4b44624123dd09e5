-- Usage whose operator or tariff was not in the first extract, but came with a later one.
WITH operator_lives AS (
    SELECT nk_id_operador, list(o) AS versions, nk_id_operador NOT IN (
        SELECT nk_id_operador FROM screened_operators
        WHERE outcome = 'accepted' AND fecha_corte = (SELECT min(fecha_corte) FROM operadores_cortes)
    ) AS is_late
    FROM refresh_dim_operador o WHERE sk_operador > 0 GROUP BY nk_id_operador
), tariff_lives AS (
    SELECT nk_id_tarifa, list(t) AS versions, nk_id_tarifa NOT IN (
        SELECT nk_id_tarifa FROM screened_tariffs
        WHERE outcome = 'accepted' AND fecha_corte = (SELECT min(fecha_corte) FROM tarifas_cortes)
    ) AS is_late
    FROM refresh_dim_tarifa t WHERE sk_tarifa > 0 GROUP BY nk_id_tarifa
)
SELECT coalesce(day_key(u.fecha_transaccion), -1) AS sk_fecha,
    coalesce(o.nk_id_operador, 'N/A') AS nk_id_operador,
    coalesce(list_max([
        v.version_no FOR v IN o.versions IF o.is_late
        AND u.fecha_transaccion::DATE BETWEEN v.fecha_inicio_vigencia AND v.fecha_fin_vigencia
    ]), 1) AS operator_version,
    coalesce(t.nk_id_tarifa, -1) AS nk_id_tarifa,
    coalesce(list_max([
        v.version_no FOR v IN t.versions IF t.is_late
        AND u.fecha_transaccion::DATE BETWEEN v.fecha_inicio_vigencia AND v.fecha_fin_vigencia
    ]), 1) AS tariff_version,
    sdr AS monto_sdr, o.is_late IS TRUE AS operator_repaired, t.is_late IS TRUE AS tariff_repaired
FROM measured_usage u
LEFT JOIN operator_lives o ON o.nk_id_operador = u.clean_id
LEFT JOIN tariff_lives t ON t.nk_id_tarifa = u.id_tarifa_aplicada
WHERE in_calendar(u.fecha_transaccion) IS NOT FALSE AND (o.is_late OR t.is_late)
