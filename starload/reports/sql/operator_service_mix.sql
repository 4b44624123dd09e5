WITH attributed AS (
    SELECT u.*, coalesce(nk_id_operador, 'N/A') AS nk_id_operador
    FROM dated_usage u LEFT JOIN load_dim_operador ON nk_id_operador = clean_id
)
SELECT nk_id_operador, status,
    coalesce(sum(quantity) FILTER (service = 'GPRS'), 0) AS data_kb,
    coalesce(sum(quantity) FILTER (service = 'PORTAL'), 0) AS voice_min,
    count(*) FILTER (service = 'CAMEL') AS event_count,
    coalesce(sum(monto_sdr) FILTER (service = 'GPRS'), 0) AS data_sdr,
    coalesce(sum(monto_sdr) FILTER (service = 'PORTAL'), 0) AS voice_sdr,
    coalesce(sum(monto_sdr) FILTER (service = 'CAMEL'), 0) AS event_sdr,
    max(fecha) AS last_day
FROM load_dim_operador LEFT JOIN attributed USING (nk_id_operador)
GROUP BY ALL
