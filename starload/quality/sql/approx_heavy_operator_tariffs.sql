SELECT service, partner AS id_operador, coalesce(id_tarifa_aplicada, -1) AS id_tarifa,
    count(*) AS records, (sum(count(*)) OVER (PARTITION BY service))::BIGINT AS service_records
FROM all_usage
GROUP BY 1, 2, 3
QUALIFY records * 200 >= service_records
