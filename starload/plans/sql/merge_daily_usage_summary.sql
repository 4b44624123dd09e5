SELECT fecha, partner AS id_operador, service, count(*) AS records,
    money(monto_sdr) AS monto_sdr, money(monto_local_usd) AS monto_local_usd,
    count(DISTINCT month_key(fecha_registro))::INTEGER AS batches,
    max(month_key(fecha_registro)) AS last_batch
FROM dated_usage
GROUP BY ALL
