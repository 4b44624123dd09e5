-- Log rows with whether the initial load and whether a later load accepts them.
SELECT *, coalesce(day_key(fecha_creacion), -1) AS sk_fecha_creacion,
    (in_calendar(fecha_creacion) AND in_calendar(fecha_envio_ftp)) IS NOT FALSE AS well_dated,
    (length(cleaned(estado_envio)) > 30) IS TRUE AS too_long,
    well_dated AND NOT too_long AS fit_at_first,
    well_dated AND (length(estado_envio) > 30) IS NOT TRUE AS fit_later
FROM byte_envio_tap_log
