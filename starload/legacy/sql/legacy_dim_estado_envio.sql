SELECT row_number() OVER (ORDER BY label) AS sk_estado_envio, label AS estado_envio
FROM (
    SELECT label FROM legacy_statuses
    UNION
    SELECT 'SIN ESTADO' WHERE NOT EXISTS (SELECT 1 FROM byte_envio_tap_log)
)
WHERE length(label) <= 30 AND label <> 'DESCONOCIDO'
UNION ALL
SELECT -1, 'DESCONOCIDO'
