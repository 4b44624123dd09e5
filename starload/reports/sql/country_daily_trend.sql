WITH every_day AS (
    SELECT nk_id_pais,
        unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM described_usage GROUP BY nk_id_pais
), daily AS (
    SELECT nk_id_pais, fecha, count(sk_fecha) AS records, money(monto_local_usd) AS revenue_usd
    FROM every_day LEFT JOIN described_usage USING (nk_id_pais, fecha) GROUP BY ALL
)
SELECT *, sum(revenue_usd) OVER seven AS week_usd, avg(records) OVER seven AS week_mean_records
FROM daily
WINDOW seven AS (PARTITION BY nk_id_pais ORDER BY fecha ROWS 6 PRECEDING)
