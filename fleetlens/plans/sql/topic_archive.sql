-- Every record of the topic once, with the UTC date of its record time.
SELECT DISTINCT key, value, topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM vehicle_messages
