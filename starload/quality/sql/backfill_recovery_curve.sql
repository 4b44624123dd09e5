WITH delays AS (
    SELECT service, greatest(fecha_registro::DATE - fecha, 0)::INTEGER AS days_back, monto_sdr
    FROM dated_usage
)
SELECT service, days_back, count(*) AS records, money(monto_sdr) AS monto_sdr,
    (SELECT avg((e.days_back <= d.days_back)::INTEGER) FROM delays e WHERE e.service = d.service)
        AS recovered_share,
    (SELECT money(e.monto_sdr) FROM delays e
        WHERE e.service = d.service AND e.days_back > d.days_back) AS still_missing_sdr
FROM delays d
GROUP BY service, days_back
