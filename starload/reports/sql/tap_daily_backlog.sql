WITH every_day AS (
    SELECT unnest(generate_series(min(created_on), max(created_on), INTERVAL 1 DAY))::DATE AS fecha
    FROM described_transmissions
)
SELECT nk_id_pais, fecha, count(*) AS open_files, money(monto_total_sdr) AS open_sdr,
    max(fecha - created_on)::INTEGER AS oldest_age_days
FROM every_day
JOIN described_transmissions ON created_on <= fecha AND fecha < coalesce(sent_on, DATE '9999-01-01')
GROUP BY ALL
