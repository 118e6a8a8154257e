WITH good AS (
    SELECT map_from_entries(list((name, cell))) AS f
    FROM (${csv_field_checks})
    GROUP BY file_name, line_no
    HAVING bool_and(well_formed AND valid)
)
SELECT f['trans_num'] AS trans_num, try_cast(f['trans_date_trans_time'] AS TIMESTAMP) AS trans_date_trans_time,
       try_cast(f['cc_num'] AS BIGINT) AS cc_num, f['merchant'] AS merchant, f['category'] AS category,
       try_cast(f['amt'] AS DOUBLE) AS amt, f['first'] AS first, f['last'] AS last, f['gender'] AS gender,
       f['street'] AS street, f['city'] AS city, f['state'] AS state, try_cast(f['zip'] AS INTEGER) AS zip,
       try_cast(f['lat'] AS DOUBLE) AS lat, try_cast(f['long'] AS DOUBLE) AS long,
       try_cast(f['city_pop'] AS INTEGER) AS city_pop, f['job'] AS job, try_cast(f['dob'] AS DATE) AS dob,
       try_cast(f['unix_time'] AS BIGINT) AS unix_time, try_cast(f['merch_lat'] AS DOUBLE) AS merch_lat,
       try_cast(f['merch_long'] AS DOUBLE) AS merch_long, try_cast(f['is_fraud'] AS INTEGER) AS is_fraud
FROM good
