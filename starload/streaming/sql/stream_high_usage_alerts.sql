SELECT DISTINCT ON (id_operador, fecha) *
FROM (
    SELECT partner AS id_operador, fecha, fecha_registro AS alerted_at,
        count(*) OVER so_far AS records, sum(monto_sdr) OVER so_far AS running_sdr
    FROM dated_usage
    WINDOW so_far AS (PARTITION BY partner, fecha ORDER BY fecha_registro)
)
WHERE running_sdr >= 200
ORDER BY alerted_at
