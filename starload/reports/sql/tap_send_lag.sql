SELECT anio_mes AS created_month, month_key(sent_on) AS sent_month,
    (sent_on - created_on)::INTEGER AS lag_days,
    count(*) AS files, money(monto_total_sdr) AS monto_total_sdr, share_within
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY anio_mes ORDER BY sent_on - created_on) AS share_within
    FROM described_transmissions WHERE created_on IS NOT NULL AND sent_on IS NOT NULL
)
GROUP BY ALL
