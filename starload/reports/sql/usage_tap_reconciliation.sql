WITH used AS (
    SELECT nk_id_operador, anio_mes, count(*) AS n, money(monto_sdr) AS sdr
    FROM described_usage GROUP BY ALL
), billed AS (
    SELECT nk_id_operador, anio_mes, sum(cantidad_cdrs_incluidos)::BIGINT AS n,
        money(monto_total_sdr) AS sdr
    FROM described_transmissions WHERE estado_envio = 'ENV' GROUP BY ALL
)
SELECT nk_id_operador, anio_mes,
    coalesce(used.n, 0) AS usage_records, coalesce(used.sdr, 0) AS usage_sdr,
    coalesce(billed.n, 0) AS billed_records, coalesce(billed.sdr, 0) AS billed_sdr,
    usage_sdr - billed_sdr AS unbilled_sdr,
    sum(unbilled_sdr) OVER (PARTITION BY nk_id_operador ORDER BY anio_mes) AS balance_sdr
FROM used FULL JOIN billed USING (nk_id_operador, anio_mes)
