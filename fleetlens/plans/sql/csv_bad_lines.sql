-- The bad data lines, exactly as stored.
WITH parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_replace(line, '\r$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
                                  lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END)
         END AS fields
  FROM reading_files WHERE line_no > 1
),
typed AS (
  SELECT file_name, line_no, line, fields[1] AS "timestamp", fields[2] AS id, fields[3] AS type,
         len(fields) < 10 OR NOT COALESCE(list_bool_and(list_transform(fields[4:10], lambda f: regexp_full_match(f, '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*'))), false) AS bad,
         fields
  FROM parsed
),
numbers AS (
  SELECT *,
         CASE WHEN regexp_full_match(fields[4], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[4]) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(fields[5], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[5]) AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(fields[6], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[6]) AS DOUBLE) END AS speed_kmh,
         CASE WHEN regexp_full_match(fields[7], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[7]) AS DOUBLE) END AS acceleration,
         CASE WHEN regexp_full_match(fields[8], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[8]) AS DOUBLE) END AS distance,
         CASE WHEN regexp_full_match(fields[9], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[9]) AS DOUBLE) END AS odometer,
         CASE WHEN regexp_full_match(fields[10], '\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*') THEN TRY_CAST(trim(fields[10]) AS DOUBLE) END AS pos
  FROM typed
)
SELECT file_name, line_no, line FROM numbers WHERE bad
