SELECT coalesce(in_month, in_quarter, in_year, 'all') AS period,
    coalesce(country, 'all') AS nk_id_pais, coalesce(kind, 'all') AS tipo_trafico,
    count(*) AS records, count(DISTINCT nk_id_operador) AS operators,
    money(monto_sdr) AS monto_sdr, money(monto_local_usd) AS monto_local_usd
FROM (
    SELECT *, nk_id_pais AS country, tipo_trafico AS kind, strftime(fecha, '%Y') AS in_year,
        in_year || '-Q' || quarter(fecha) AS in_quarter, strftime(fecha, '%Y-%m') AS in_month
    FROM described_usage WHERE fecha IS NOT NULL
)
GROUP BY ROLLUP (in_year, in_quarter, in_month), CUBE (country, kind)
HAVING count(*) > 0
