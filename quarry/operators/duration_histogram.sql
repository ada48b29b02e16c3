WITH v AS (
  SELECT lower(trim(adapter_type)) AS adapter, greatest(duration_ms, 0) / 1000.0 AS x
  FROM attempts WHERE duration_ms IS NOT NULL
), b(le, bound) AS (
  VALUES ('0.05', 0.05), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2', 2.0), ('5', 5.0),
         ('10', 10.0), ('30', 30.0), ('60', 60.0), ('120', 120.0), ('Inf', 'inf'::DOUBLE)
), t AS (
  SELECT adapter, sum(x) AS value_sum, count(*) AS value_count FROM v GROUP BY 1
)
SELECT t.adapter, b.le, (SELECT count(*) FROM v WHERE v.adapter = t.adapter AND v.x <= b.bound) AS cumulative,
       t.value_sum, t.value_count
FROM t CROSS JOIN b
