WITH answers AS (
    SELECT * EXCLUDE (prediction_result), CASE WHEN json_valid(prediction_result) THEN prediction_result END AS answer
    FROM classifier_responses
),
numbers AS (
    SELECT * EXCLUDE (answer),
           try_cast(coalesce(answer ->> '$.class', answer ->> '$.prediction') AS DOUBLE) AS class,
           try_cast(coalesce(answer ->> '$.probability."1"', answer ->> '$.probability[1]') AS DOUBLE) AS chance
    FROM answers
)
SELECT * EXCLUDE (class, chance),
       CASE WHEN class IN (0, 1) THEN class::INTEGER END AS predicted_fraud,
       CASE WHEN chance BETWEEN 0 AND 1 THEN chance END AS fraud_probability,
       predicted_fraud IS NOT NULL AND fraud_probability IS NOT NULL AS parsed
FROM numbers
