"""DuckDB reference queries for the exact results of ``plans.preparation``."""

from panelgrade.plans.shared_sql import (
    CLASS_ORDER,
    COMPLETE,
    CURRENT_SAMPLES,
    FEATURE_LIST,
    USABLE,
)
from panelgrade.schema import FEATURES

_SAMPLE_SETS = f"""
sets AS (
    SELECT 'train' AS set_name, * FROM train_samples
    UNION ALL BY NAME
    SELECT 'validation' AS set_name, * FROM validation_samples),
measurements AS (
    SELECT set_name, sample_id, unnest(range({len(FEATURES)})) AS feature_no,
           unnest({list(FEATURES)}) AS feature_name, unnest([{FEATURE_LIST}]) AS x
    FROM sets)"""

INPUT_VIOLATIONS = f"""
WITH {_SAMPLE_SETS},
checks AS (
    SELECT set_name, sample_id, feature_name AS column_name,
           CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'nan' WHEN isinf(x) THEN 'infinite'
           END AS fault
    FROM measurements
    UNION ALL
    SELECT set_name, sample_id, 'quality',
           CASE WHEN quality IS NULL THEN 'null'
                WHEN quality NOT IN (SELECT quality FROM train_samples WHERE quality IS NOT NULL)
                    THEN 'unseen' END
    FROM sets)
SELECT set_name, column_name, fault, count(*) AS n_rows, min(sample_id) AS first_sample_id
FROM checks WHERE fault IS NOT NULL GROUP BY ALL"""

CLASS_BALANCE = f"""
WITH {_SAMPLE_SETS}
SELECT *, train_rows / nullif(sum(train_rows) OVER (), 0) AS train_share,
       validation_rows / nullif(sum(validation_rows) OVER (), 0) AS validation_share
FROM (SELECT quality, count(*) FILTER (set_name = 'train') AS train_rows,
             count(*) FILTER (set_name = 'validation') AS validation_rows
      FROM sets WHERE quality IS NOT NULL GROUP BY ALL)"""

CLASS_INDEX = f"""
SELECT quality, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY {CLASS_ORDER}) - 1 AS INTEGER) AS label_index
FROM train_samples WHERE quality IS NOT NULL GROUP BY quality"""

TEXT_CLASS_INDEX = """
SELECT o_orderpriority AS class_value, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, o_orderpriority) - 1 AS INTEGER)
           AS label_index
FROM orders WHERE o_orderpriority IS NOT NULL GROUP BY o_orderpriority"""

INDEXED_VALIDATION = f"""
WITH classes AS ({CLASS_INDEX})
SELECT sample_id, validation_samples.quality,
       CAST(coalesce(label_index, (SELECT count(*) FROM classes)) AS INTEGER) AS label_index,
       classes.quality AS restored_quality
FROM validation_samples LEFT JOIN classes ON classes.quality = validation_samples.quality"""

INDEXED_KNOWN_VALIDATION = f"""
SELECT sample_id, quality, label_index
FROM validation_samples JOIN ({CLASS_INDEX}) USING (quality)"""

VECTOR_ELEMENTS = f"""
WITH {_SAMPLE_SETS}
SELECT sample_id, CAST(feature_no AS INTEGER) AS feature_no, feature_name,
       coalesce(x, CAST('NaN' AS DOUBLE)) AS feature_value
FROM measurements WHERE set_name = 'validation'"""

COMPLETE_VECTOR_ELEMENTS = f"""
SELECT * FROM ({VECTOR_ELEMENTS})
WHERE sample_id IN (SELECT sample_id FROM validation_samples WHERE {COMPLETE})"""

PREPARED_SETS = f"""
WITH {_SAMPLE_SETS}
SELECT set_name, sample_id, label_index,
       {", ".join(f"{name} AS x{i}" for i, name in enumerate(FEATURES))}
FROM sets JOIN ({CLASS_INDEX}) USING (quality) WHERE {COMPLETE}"""

BINARY_TARGETS = f"""
SELECT sample_id, label_index AS class_index, classes.quality AS class_quality,
       CAST(usable.quality = classes.quality AS INTEGER) AS target
FROM (SELECT * FROM train_samples WHERE {USABLE}) AS usable, ({CLASS_INDEX}) AS classes"""

FEATURE_PROFILE = f"""
WITH {_SAMPLE_SETS},
finite AS (SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x) FROM measurements)
SELECT set_name, feature_name, count(x) AS n_finite, count(sample_id) - count(x) AS n_invalid,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value
FROM (SELECT unnest(['train', 'validation']) AS set_name)
CROSS JOIN (SELECT unnest({list(FEATURES)}) AS feature_name)
LEFT JOIN finite USING (set_name, feature_name)
GROUP BY ALL"""

LAB_SHIFTS = f"""
WITH {CURRENT_SAMPLES},
labs AS (
    SELECT lab_id, feature_name, count(*) FILTER (isfinite(x)) AS n_finite,
           avg(x) FILTER (isfinite(x)) AS mean_value
    FROM (SELECT lab_id, unnest({list(FEATURES)}) AS feature_name, unnest([{FEATURE_LIST}]) AS x
          FROM current_samples)
    GROUP BY ALL)
SELECT labs.*, (labs.mean_value - usual.mean_value) / nullif(usual.std_value, 0) AS shift
FROM labs JOIN ({FEATURE_PROFILE}) AS usual USING (feature_name) WHERE set_name = 'train'"""
