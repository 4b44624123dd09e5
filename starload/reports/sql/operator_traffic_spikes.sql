WITH daily AS (
    SELECT partner AS id_operador, fecha, count(*) AS records FROM dated_usage GROUP BY ALL
), centred AS (
    SELECT *, quantile_disc(records, 0.5) OVER (PARTITION BY id_operador) AS median_records
    FROM daily QUALIFY count(*) OVER (PARTITION BY id_operador) >= 14
)
SELECT *,
    greatest(quantile_disc(abs(records - median_records), 0.5) OVER (PARTITION BY id_operador), 1)
        AS spread,
    (records - median_records) / spread AS score
FROM centred
QUALIFY score > 6
