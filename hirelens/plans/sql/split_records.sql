-- Each raw record with its header names, its fields, and `field`, a map of its non-missing values by name.
WITH quoted AS (
    SELECT
        *,
        string_split(header_line, ',') AS names,
        regexp_full_match(record_line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        regexp_extract_all(record_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields
    FROM csv_records
),
unquoted AS (
    SELECT
        *,
        NOT well_quoted OR len(raw_fields) > len(names) AS malformed,
        [CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END FOR raw IN raw_fields] AS fields
    FROM quoted
)
SELECT
    *,
    map_from_entries([
        (name, fields[list_position(names, name)]) FOR name IN list_distinct(names)
        IF NOT malformed AND fields[list_position(names, name)] NOT IN ('', 'NA', 'N/A', 'NULL', 'null')
    ]) AS field,
    map_from_entries([
        (entry.key, entry.value::BIGINT) FOR entry IN map_entries(field)
        IF regexp_full_match(entry.value, '[0-9]{1,18}')
    ]) AS id
FROM unquoted
