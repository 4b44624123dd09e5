WITH used AS (
    SELECT partner, count(*) AS n, money(monto_sdr) AS sdr, max(fecha_registro) AS latest
    FROM all_usage GROUP BY ALL
), billed AS (
    SELECT coalesce(cleaned(id_operador), 'N/A') AS partner,
        sum(cantidad_cdrs_incluidos)::BIGINT AS n, money(monto_total_sdr) AS sdr,
        max(fecha_registro) AS latest
    FROM byte_envio_tap_log WHERE cleaned(estado_envio) = 'ENV' GROUP BY ALL
)
SELECT partner AS id_operador,
    coalesce(used.n, 0) AS usage_records, coalesce(used.sdr, 0) AS usage_sdr,
    coalesce(billed.n, 0) AS billed_records, coalesce(billed.sdr, 0) AS billed_sdr,
    usage_sdr - billed_sdr AS balance_sdr, greatest(used.latest, billed.latest) AS updated_at
FROM used FULL JOIN billed USING (partner)
