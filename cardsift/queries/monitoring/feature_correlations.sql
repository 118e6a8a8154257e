WITH inputs AS (SELECT row_number() OVER () AS n, * EXCLUDE is_fraud FROM (${training_inputs})),
cells AS MATERIALIZED (FROM inputs UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE n))))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value * b.value) AS pair_rows,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.n = b.n AND a.feature < b.feature
GROUP BY ALL
