WITH monthly AS (
    SELECT partner, anio_mes, year(fecha) * 12 + month(fecha) AS month_no,
        money(monto_local_usd) AS usd
    FROM dated_usage GROUP BY ALL
)
SELECT m.partner AS id_operador, m.anio_mes, m.usd AS revenue_usd,
    coalesce(p.usd, 0) AS previous_usd,
    (m.usd - p.usd)::DOUBLE / nullif(abs(p.usd), 0)::DOUBLE AS growth,
    sum(m.usd) OVER (PARTITION BY m.partner, m.anio_mes // 100 ORDER BY m.anio_mes)
        AS year_to_date_usd
FROM monthly m LEFT JOIN monthly p ON p.partner = m.partner AND p.month_no = m.month_no - 1
