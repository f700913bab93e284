WITH v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS valid FROM messages),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM v)
SELECT key, topic, "partition", "offset", "timestamp",
       CASE WHEN topic IN ('trades', 'sensors') AND json_type(obj, '$.CreatedTime') = 'VARCHAR'
            THEN json_extract_string(obj, '$.CreatedTime') END AS created_time,
       CASE WHEN topic = 'trades' AND json_type(obj, '$.Type') = 'VARCHAR'
            THEN json_extract_string(obj, '$.Type') END AS type,
       CASE WHEN topic = 'trades' AND json_type(obj, '$.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract(obj, '$.Amount') AS DOUBLE) END AS amount,
       CASE WHEN topic = 'trades' AND json_type(obj, '$.BrokerCode') = 'VARCHAR'
            THEN json_extract_string(obj, '$.BrokerCode') END AS broker_code,
       CASE WHEN topic = 'sensors' AND json_type(obj, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract(obj, '$.Reading') AS DOUBLE) END AS reading
FROM o
