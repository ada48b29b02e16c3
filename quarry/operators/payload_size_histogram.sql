WITH v AS (
  SELECT lower(trim(adapter_type)) AS adapter, payload_bytes AS x FROM attempts WHERE payload_bytes IS NOT NULL
), b(le, bound) AS (
  VALUES ('1024', 1024.0), ('10240', 10240.0), ('102400', 102400.0), ('1024000', 1024000.0),
         ('10240000', 10240000.0), ('104857600', 104857600.0), ('Inf', 'inf'::DOUBLE)
), t AS (
  SELECT adapter, sum(x)::DOUBLE AS value_sum, count(*) AS value_count FROM v GROUP BY 1
)
SELECT t.adapter, b.le, (SELECT count(*) FROM v WHERE v.adapter = t.adapter AND v.x <= b.bound) AS cumulative,
       t.value_sum, t.value_count
FROM t CROSS JOIN b
