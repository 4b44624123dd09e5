SELECT *, coalesce(CASE cleaned(estado_envio)
    WHEN 'PEN' THEN 'PENDIENTE DE ENVÍO'
    WHEN 'ENV' THEN 'ENVIADO EXITOSAMENTE'
    WHEN 'ERR' THEN 'ERROR DE TRANSMISIÓN'
    WHEN 'RECH' THEN 'RECHAZADO'
END, cleaned(estado_envio), 'SIN ESTADO') AS label
FROM byte_envio_tap_log
