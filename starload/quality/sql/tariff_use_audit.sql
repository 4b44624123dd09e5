WITH uses AS (
    SELECT *, fecha < fecha_inicio_vigencia AS early, fecha > fecha_fin_vigencia AS late,
        tipo_trafico <> service || ' - '
            || MAP {'GPRS': 'DATOS MÓVILES', 'PORTAL': 'VOZ', 'CAMEL': 'EVENTOS'}[service] AS wrong
    FROM load_dim_tarifa LEFT JOIN dated_usage ON id_tarifa_aplicada = nk_id_tarifa
    WHERE sk_tarifa <> -1
)
SELECT nk_id_tarifa, tipo_trafico, count(fecha) AS records,
    count(*) FILTER (early) AS before_start, count(*) FILTER (late) AS after_end,
    count(*) FILTER (wrong) AS wrong_service,
    coalesce(sum(monto_sdr) FILTER (early OR late OR wrong), 0) AS suspect_sdr,
    max(fecha) AS last_used
FROM uses
GROUP BY ALL
