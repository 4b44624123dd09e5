WITH versions AS (
    SELECT nk_id_tarifa, fecha_inicio_vigencia AS first_day, fecha_fin_vigencia AS last_day
    FROM refresh_dim_tarifa
), cuts AS (
    SELECT DISTINCT nk_id_tarifa, unnest([first_day, last_day + 1]) AS cut
    FROM versions WHERE first_day <= last_day
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY nk_id_tarifa ORDER BY cut) - 1 AS until, (
        SELECT least(count(*), 2) FROM versions v
        WHERE v.nk_id_tarifa = cuts.nk_id_tarifa AND cut BETWEEN first_day AND last_day
    ) AS depth
    FROM cuts
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY nk_id_tarifa ORDER BY cut)
        - row_number() OVER (PARTITION BY nk_id_tarifa, depth ORDER BY cut) AS island
    FROM pieces WHERE until IS NOT NULL
)
SELECT nk_id_tarifa, if(depth = 0, 'gap', 'overlap') AS issue,
    min(cut) AS first_day, max(until) AS last_day
FROM islands WHERE depth <> 1 GROUP BY nk_id_tarifa, depth, island
UNION ALL
SELECT nk_id_tarifa, 'reversed', first_day, last_day FROM versions WHERE last_day < first_day
