"""DuckDB SQL equivalent of the CSV loader, for files without line breaks in quoted fields."""

_CSV_RECORD_PATTERN = (
    '^"?([^,"]*)"?,("(?:[^"]|"")*"|[^,"\\r][^,\\r]*|),"?([^,"]*)"?,"?([^,"]*)"?$'
)

CSV_RECORDS = rf"""
WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM center_csv_files),
fields AS (
    SELECT file_name, regexp_full_match(line, '{_CSV_RECORD_PATTERN}') AS has_four_fields,
        unnest(regexp_extract(line, '{_CSV_RECORD_PATTERN}', ['id', 'name', 'latitude', 'longitude']))
    FROM lines WHERE line <> ''),
rejected AS (
    SELECT file_name FROM center_csv_files WHERE NOT regexp_matches(csv_text, '^id,name,latitude,longitude(\r?\n|$)')
    UNION
    SELECT file_name FROM fields
    WHERE NOT has_four_fields OR NOT regexp_full_match(id, '([-+]?\d+)?')
        OR (latitude <> '' AND try_cast(latitude AS DOUBLE) IS NULL)
        OR (longitude <> '' AND try_cast(longitude AS DOUBLE) IS NULL))
SELECT file_name, true AS accepted, try_cast(id AS BIGINT) AS id,
    nullif(CASE WHEN name LIKE '"%"' THEN replace(name[2:-2], '""', '"') ELSE name END, '') AS name,
    try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude
FROM fields ANTI JOIN rejected USING (file_name)
UNION ALL SELECT file_name, false, NULL, NULL, NULL, NULL FROM rejected"""

CENTER_SEED_RECORDS = f"""
SELECT id, name, latitude, longitude FROM ({CSV_RECORDS}) WHERE accepted AND file_name = 'centers_new.csv'"""
