SELECT *, row_number() OVER ranking AS place, sum(revenue_sdr) OVER ranking AS running_sdr,
    running_sdr::DOUBLE / nullif(sum(revenue_sdr) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT id_tarifa_aplicada AS id_tarifa, count(*) AS records, money(monto_sdr) AS revenue_sdr
    FROM all_usage WHERE id_tarifa_aplicada IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue_sdr DESC, id_tarifa)
