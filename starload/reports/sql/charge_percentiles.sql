SELECT service, anio_mes, records,
    amounts[ceil(records * 50 / 100)::BIGINT] AS p50_sdr,
    amounts[ceil(records * 90 / 100)::BIGINT] AS p90_sdr,
    amounts[ceil(records * 99 / 100)::BIGINT] AS p99_sdr,
    amounts[records] AS max_sdr
FROM (
    SELECT service, anio_mes, count(*) AS records, list(monto_sdr ORDER BY monto_sdr) AS amounts
    FROM dated_usage WHERE monto_sdr IS NOT NULL GROUP BY ALL
)
