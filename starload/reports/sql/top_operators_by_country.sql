WITH monthly AS (
    SELECT anio_mes, nk_id_pais, nk_id_operador, nombre_operador, money(monto_local_usd) AS usd
    FROM described_usage WHERE fecha IS NOT NULL AND nk_id_operador <> 'N/A' GROUP BY ALL
)
SELECT anio_mes, nk_id_pais,
    (row_number() OVER (country ORDER BY usd DESC, nk_id_operador))::INTEGER AS place,
    nk_id_operador, nombre_operador, usd AS monto_local_usd,
    usd::DOUBLE / nullif(sum(usd) OVER country, 0)::DOUBLE AS country_share
FROM monthly
WINDOW country AS (PARTITION BY anio_mes, nk_id_pais)
QUALIFY place <= 3
