SELECT table_name, key_text, count(*) AS row_count
FROM (
    SELECT 'pais', cleaned(id_pais) FROM pais
    UNION ALL
    SELECT 'operadores', cleaned(id_operador) FROM operadores
    UNION ALL
    SELECT 'operadores_cortes', cleaned(id_operador) || '|' || fecha_corte FROM operadores_cortes
    UNION ALL
    SELECT 'tasa_de_cambio', coalesce(cleaned(moneda_origen), 'N/D') || '|'
        || coalesce(cleaned(moneda_destino), 'USD') || '|' || fecha_desde::DATE
    FROM tasa_de_cambio WHERE fecha_desde IS NOT NULL
) keyed (table_name, key_text)
GROUP BY ALL
HAVING count(*) > 1
