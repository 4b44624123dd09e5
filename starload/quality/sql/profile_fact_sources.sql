WITH cells AS (
    SELECT 'byte_gprs_sv' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM byte_gprs_sv)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'byte_portal_sv', * FROM (SELECT COLUMNS(*)::VARCHAR FROM byte_portal_sv)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'byte_camel_sv', * FROM (SELECT COLUMNS(*)::VARCHAR FROM byte_camel_sv)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'byte_envio_tap_log', * FROM (SELECT COLUMNS(*)::VARCHAR FROM byte_envio_tap_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS holders,
        column_name IN ('id_operador', 'estado_envio') AS is_text
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(holders) AS top_count,
    if(is_text, count(*) FILTER (cell <> cleaned(cell)), NULL) AS unclean_count,
    if(is_text OR column_name LIKE 'fecha%', NULL, count(*) FILTER (cell LIKE '-%'))
        AS negative_count
FROM counted
GROUP BY table_name, column_name, is_text
