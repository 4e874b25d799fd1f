"""DuckDB reference queries for ``plans.files``."""

from panelgrade.plans.shared_sql import (
    COMPLETE,
    FEATURE_HEADER_LIST,
    FEATURE_LIST,
    FILES,
    IS_NUMBER,
    LINES,
    RECORDS,
    USABLE,
)

_HEADER_COLUMNS = """
header_columns AS (
    SELECT file_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS column_no,
           unnest(names) AS column_name
    FROM files)"""

HEADER_NAMES = f"""
WITH {FILES}, {_HEADER_COLUMNS}
SELECT *, CASE WHEN column_name NOT IN ('quality', 'label') THEN CAST(
    count(*) FILTER (column_name NOT IN ('quality', 'label'))
        OVER (PARTITION BY file_id ORDER BY column_no) - 1 AS INTEGER) END AS feature_no
FROM header_columns"""

INFERRED_TYPES = f"""
WITH {LINES}, {_HEADER_COLUMNS},
filled_cells AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole
    FROM (SELECT file_id, generate_subscripts(cells, 1) - 1 AS column_no, unnest(cells) AS cell
          FROM lines WHERE NOT is_blank AND len(cells) = len(names))
    WHERE cell <> '')
SELECT file_id, header_columns.column_no, column_name, count(cell) AS n_values,
    CASE WHEN count(cell) = 0 THEN 'string'
         WHEN bool_and(is_whole AND TRY_CAST(cell AS INTEGER) IS NOT NULL) THEN 'int'
         WHEN bool_and(is_whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(cell = 'NaN' OR {IS_NUMBER}) THEN 'double'
         ELSE 'string' END AS inferred_type
FROM header_columns LEFT JOIN filled_cells USING (file_id, column_no)
GROUP BY ALL"""

_STATUS = f"""
CASE WHEN header_line IS NULL THEN 'empty'
     WHEN len(names) = 1 AND regexp_matches(names[1], '[;,]') THEN 'wrong_separator'
     WHEN len(list_distinct(names)) < len(names) THEN 'repeated_column'
     WHEN NOT list_has_all(names, {FEATURE_HEADER_LIST}) THEN 'missing_feature'
     WHEN NOT is_standard THEN 'extra_column'
     WHEN file_role IN ('train', 'validate') AND NOT list_contains(names, 'quality')
         THEN 'missing_quality'
     ELSE 'ok' END"""

FILE_STATUSES = f"""
WITH {LINES}
SELECT file_id, file_role, CAST(coalesce(len(names), 0) AS INTEGER) AS n_columns,
       (SELECT count(*) FROM lines WHERE lines.file_id = files.file_id AND NOT is_blank) AS n_lines,
       {_STATUS} AS status
FROM files"""

TYPED_RECORDS = f"""
WITH {RECORDS}
SELECT file_id, line_no, file_role, {FEATURE_LIST}, quality FROM records"""

_VALIDATED_LINES = f"""{RECORDS},
trained AS (SELECT DISTINCT sep, quality FROM records WHERE file_role = 'train' AND {USABLE}),
judged AS (
    SELECT file_id, line_no, line_text,
        CASE WHEN is_blank THEN 'blank'
             WHEN is_standard IS NOT TRUE THEN 'bad_file'
             WHEN records.file_role IS NULL THEN 'malformed'
             WHEN NOT {COMPLETE} THEN 'missing_feature'
             WHEN lines.file_role IN ('train', 'validate') AND records.quality IS NULL
                 THEN 'missing_quality'
             WHEN lines.file_role = 'validate' AND trained.quality IS NULL THEN 'unseen_class'
        END AS reason
    FROM lines
    LEFT JOIN records USING (file_id, line_no)
    LEFT JOIN trained ON trained.sep = records.sep AND trained.quality = records.quality)"""

QUARANTINED_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT file_id, line_no, reason, line_text FROM judged WHERE reason <> 'blank'"""

LINE_COUNTS = f"""
WITH {_VALIDATED_LINES}
SELECT file_id, file_path, file_role,
       CASE WHEN file_path IS NULL THEN 'unlisted' ELSE {_STATUS} END AS status,
       count(line_no) AS n_lines, count(*) FILTER (reason = 'blank') AS n_blank,
       count(*) FILTER (reason <> 'blank') AS n_rejected,
       count(line_no) FILTER (reason IS NULL) AS n_usable
FROM files FULL JOIN judged USING (file_id)
GROUP BY ALL"""
