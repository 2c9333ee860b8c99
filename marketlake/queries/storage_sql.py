"""DuckDB reference SQL for the ``storage`` queries."""

_FILES_WITH_LAYER = """
layered AS (
    SELECT *, regexp_extract(file_path, '^(raw|refined)/', 1) AS layer,
           ends_with(file_path, '.parquet') AS is_data
    FROM lake_files WHERE layer <> '')"""

PARTITION_TOTALS = f"""
WITH {_FILES_WITH_LAYER},
named AS (
    SELECT *, regexp_extract(file_path, 'date=([^/]*)', 1) AS partition_name
    FROM layered WHERE layer = 'raw' AND contains(file_path, 'date=')
    UNION ALL
    SELECT *, array_to_string([s FOR s IN string_split(file_path, '/') IF contains(s, '=')], '/')
    FROM layered WHERE layer = 'refined' AND contains(file_path, 'ticker='))
SELECT layer, partition_name, count(*) AS object_count, count(*) FILTER (is_data) AS parquet_files,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified,
       count(*) OVER (PARTITION BY layer) AS layer_partitions
FROM named GROUP BY layer, partition_name"""

RAW_DATES = """
SELECT DISTINCT regexp_extract(file_path, 'date=([^/]*)', 1) AS partition_date FROM lake_files
WHERE starts_with(file_path, 'raw/') AND contains(file_path, 'date=') ORDER BY 1"""

LAYER_TOTALS = f"""
WITH {_FILES_WITH_LAYER}
SELECT layer, count(file_path) AS parquet_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (VALUES ('raw'), ('refined')) layers(layer)
LEFT JOIN (SELECT * FROM layered WHERE is_data) USING (layer) GROUP BY layer"""

LAYER_FILE_SAMPLES = f"""
WITH {_FILES_WITH_LAYER},
data_files AS (SELECT * FROM layered WHERE is_data),
placed AS (
    SELECT *, 'first' AS listing, row_number() OVER (PARTITION BY layer ORDER BY file_path) AS place
    FROM data_files
    UNION ALL
    SELECT *, 'last', row_number() OVER (PARTITION BY layer ORDER BY file_path DESC) FROM data_files
    UNION ALL
    SELECT *, 'newest', row_number() OVER (PARTITION BY layer ORDER BY modified_at DESC, file_path DESC)
    FROM data_files)
SELECT layer, listing, place::INT AS place, file_path, modified_at,
       round_even(size_bytes * 100 / 1024, 0) / 100 AS size_kib,
       round_even(size_bytes * 100 / 1048576, 0) / 100 AS size_mib
FROM placed WHERE place <= 10"""

UPLOAD_STATUSES = """
SELECT file_path, count(DISTINCT extracted_at) AS uploads, max(extracted_at) AS last_extracted_at,
       size_bytes, modified_at,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty' ELSE 'present' END
           AS verdict
FROM upload_log LEFT JOIN lake_files USING (file_path) GROUP BY ALL"""

OUTDATED_PARTITIONS = r"""
WITH split AS (SELECT *, string_split(file_path, '/') AS s FROM lake_files),
dated AS (
    SELECT *, try_cast(s[2][6:] AS DATE) AS day FROM split
    WHERE regexp_full_match(file_path, 'raw/date=\d{4}-\d\d-\d\d/[^/]+_\d{4}-\d\d-\d\d\.parquet')
      AND ends_with(file_path, s[2][6:] || '.parquet')),
raw AS (
    SELECT s[3][:-20] AS ticker, year(day)::INT AS year, month(day)::INT AS month, count(*) AS raws,
           max(modified_at) AS newest_raw_at
    FROM dated WHERE day IS NOT NULL GROUP BY ALL),
refined AS (
    SELECT s[4][8:] AS ticker, s[2][6:]::INT AS year, s[3][7:]::INT AS month, count(*) AS refineds,
           min(modified_at) AS oldest_refined_at
    FROM split
    WHERE regexp_full_match(file_path, 'refined/year=\d{4}/month=\d\d?/ticker=[^/]+/[^/]+\.parquet')
    GROUP BY ALL)
SELECT ticker, year, month,
       CASE WHEN refineds IS NULL THEN 'missing' WHEN raws IS NULL THEN 'orphan' ELSE 'stale' END
           AS problem,
       coalesce(raws, 0) AS raw_files, coalesce(refineds, 0) AS refined_files,
       newest_raw_at, oldest_refined_at
FROM raw FULL JOIN refined USING (ticker, year, month)
WHERE coalesce(newest_raw_at > oldest_refined_at, true)"""
