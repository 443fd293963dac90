"""Reference SQL (DuckDB dialect) for the study's tables, used to test the Spark jobs.

Each constant is a complete query over the views ``accidents``, ``vehicles``, ``casualties``
and ``code_labels``. Shared pieces are composed into the constants as common table
expressions; ``draw(seed)`` text is the keyed uniform draw written in SQL.
"""

from __future__ import annotations


def _draw(seed: str, *keys: str) -> str:
    parts = ", ".join(keys)
    return (f"(('0x' || substr(md5(concat_ws(':', '{seed}', {parts})), 1, 8))::BIGINT"
            f" / 4294967296.0)")


_ROW_DRAW_0 = _draw("0", "Accident_Index", "Vehicle_Reference", "Casualty_Reference")
_ROW_DRAW_123 = _draw("123", "Accident_Index", "Vehicle_Reference", "Casualty_Reference")

FEATURE_LIST = (
    "Number_of_Vehicles, Number_of_Casualties, First_Road_Class, Speed_limit, Junction_Detail, "
    "Light_Conditions, Urban_or_Rural_Area, Did_Police_Officer_Attend_Scene_of_Accident, "
    "Junction_Location, Skidding_and_Overturning, Hit_Object_off_Carriageway"
)
_FEATURES = [f.strip() for f in FEATURE_LIST.split(",")]

MERGED_ROWS_SQL = """
SELECT a.Accident_Index, v.Vehicle_Reference, c.Casualty_Reference, a.loaded_at,
       a.Accident_Severity, a.Number_of_Vehicles, a.Number_of_Casualties, a.First_Road_Class,
       a.Speed_limit, a.Junction_Detail, a.Light_Conditions, a.Urban_or_Rural_Area,
       a.Did_Police_Officer_Attend_Scene_of_Accident, v.Junction_Location,
       v.Skidding_and_Overturning, v.Hit_Object_off_Carriageway
FROM accidents a
JOIN vehicles v ON v.Accident_Index = a.Accident_Index
JOIN casualties c ON c.Accident_Index = v.Accident_Index
                 AND c.Vehicle_Reference = v.Vehicle_Reference
"""

_LABEL = ("CASE WHEN Accident_Severity = 1 THEN 0 WHEN Accident_Severity IN (2, 3) THEN 1 "
          "ELSE Accident_Severity END")

_SAMPLE_CTE = f"""
merged AS ({MERGED_ROWS_SQL}),
labelled AS (SELECT *, {_LABEL} AS label, {_ROW_DRAW_0} AS draw FROM merged),
sample AS (SELECT * FROM labelled
           WHERE (label = 0 AND draw < 1.0) OR (label = 1 AND draw < 0.02))
"""

MERGED_CASUALTY_ROWS_SQL = MERGED_ROWS_SQL

JOINED_ROW_COUNT_SQL = f"SELECT count(*)::BIGINT AS rows FROM ({MERGED_ROWS_SQL}) m"

SEVERITY_LABEL_RECODE_SQL = f"""
SELECT Accident_Index, loaded_at, Accident_Severity, ({_LABEL})::INTEGER AS label
FROM accidents
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH merged AS ({MERGED_ROWS_SQL}),
counts AS (SELECT ({_LABEL})::INTEGER AS label, count(*) AS rows FROM merged GROUP BY 1)
SELECT label, rows::BIGINT AS rows, rows / sum(rows) OVER () AS share,
       (row_number() OVER (ORDER BY rows DESC, label ASC NULLS FIRST))::INTEGER AS rank
FROM counts
"""

BALANCED_CLASS_COUNTS_SQL = f"""
WITH {_SAMPLE_CTE}
SELECT label::INTEGER AS label, count(*)::BIGINT AS rows FROM sample GROUP BY 1
"""

REBALANCED_SAMPLE_ROWS_SQL = f"""
WITH {_SAMPLE_CTE}
SELECT Accident_Index, Vehicle_Reference, Casualty_Reference, label::INTEGER AS label, draw
FROM sample
"""


def _modes_cte(source: str, name: str, cols: list[str]) -> str:
    """A CTE ``name(column, mode)`` with the mode of each column ignoring -1 and null."""
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c}::INTEGER AS value FROM {source}" for c in cols)
    return f"""
{name}_long AS ({unions}),
{name}_freq AS (SELECT "column", value, count(*) AS n FROM {name}_long
                WHERE value IS NOT NULL AND value <> -1 GROUP BY 1, 2),
{name} AS (SELECT "column", value AS mode, n FROM (
             SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) AS rn
             FROM {name}_freq) WHERE rn = 1)
"""


def _imputed_select(source: str, modes: str, cols: list[str], keep: str) -> str:
    exprs = ", ".join(
        f"CASE WHEN {c} = -1 AND (SELECT mode FROM {modes} WHERE \"column\" = '{c}') IS NOT NULL "
        f"THEN (SELECT mode FROM {modes} WHERE \"column\" = '{c}') ELSE {c} END AS {c}"
        for c in cols)
    return f"SELECT {keep}, {exprs} FROM {source}"


_COLLAPSE = {
    "Hit_Object_off_Carriageway": "-1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11",
    "Junction_Detail": "1, 2, 3, 4, 5, 6, 7, 8, 9",
    "Junction_Location": "1, 2, 3, 4, 5, 6, 7, 8",
    "Skidding_and_Overturning": "1, 2, 3, 4, 5",
}


def _collapsed_expr(c: str) -> str:
    if c in _COLLAPSE:
        return f"(CASE WHEN {c} IN ({_COLLAPSE[c]}) THEN 1 ELSE {c} END)::INTEGER AS {c}"
    return f"{c}::INTEGER AS {c}"


FEATURE_TABLE_CTE = f"""
{_SAMPLE_CTE},
{_modes_cte("sample", "modes", _FEATURES)},
imputed AS ({_imputed_select("sample", "modes", _FEATURES,
                             "Accident_Index, Vehicle_Reference, Casualty_Reference, label")}),
cleaned AS (
  SELECT Accident_Index, Vehicle_Reference, Casualty_Reference, label::INTEGER AS label,
         {", ".join(_collapsed_expr(c) for c in _FEATURES)},
         {_ROW_DRAW_123} < 0.7 AS is_train
  FROM imputed)
"""

FATALITY_FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM cleaned"

TRAIN_TEST_SPLIT_COUNTS_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT is_train, label, count(*)::BIGINT AS rows FROM cleaned GROUP BY 1, 2
"""

GROUPED_TRAIN_TEST_SPLIT_SQL = f"""
WITH {_SAMPLE_CTE},
sided AS (SELECT *, CASE WHEN {_draw("123", "Accident_Index")} < 0.7 THEN 'train'
                         ELSE 'test' END AS side FROM sample)
SELECT side, label::INTEGER AS label, count(*)::BIGINT AS rows,
       count(DISTINCT Accident_Index)::BIGINT AS accidents
FROM sided GROUP BY 1, 2
"""

FEATURE_VECTORS_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT Accident_Index, Vehicle_Reference, Casualty_Reference, label, is_train,
       [{", ".join(f"{c}::DOUBLE" for c in _FEATURES)}] AS features
FROM cleaned
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)}
"""

_RULE_CTE = f"""
{FEATURE_TABLE_CTE},
scored AS (
  SELECT label, CASE WHEN coalesce(Speed_limit, 0) >= 60 OR Light_Conditions >= 6 THEN 0
                     ELSE 1 END AS prediction
  FROM cleaned WHERE NOT is_train),
cells AS (
  SELECT count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE prediction = 0 AND label = 0)::DOUBLE AS tp0,
         count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE AS tp1,
         count(*) FILTER (WHERE label = 0)::DOUBLE AS a0,
         count(*) FILTER (WHERE label = 1)::DOUBLE AS a1,
         count(*) FILTER (WHERE prediction = 0)::DOUBLE AS p0,
         count(*) FILTER (WHERE prediction = 1)::DOUBLE AS p1
  FROM scored),
pr AS (
  SELECT *, CASE WHEN p0 = 0 THEN 0 ELSE tp0 / p0 END AS prec0,
            CASE WHEN p1 = 0 THEN 0 ELSE tp1 / p1 END AS prec1,
            CASE WHEN a0 = 0 THEN 0 ELSE tp0 / a0 END AS rec0,
            CASE WHEN a1 = 0 THEN 0 ELSE tp1 / a1 END AS rec1
  FROM cells),
m AS (
  SELECT *, CASE WHEN prec0 + rec0 = 0 THEN 0
                 ELSE 2 * prec0 * rec0 / (prec0 + rec0) END AS f1_0,
            CASE WHEN prec1 + rec1 = 0 THEN 0
                 ELSE 2 * prec1 * rec1 / (prec1 + rec1) END AS f1_1
  FROM pr)
"""

RULE_CONFUSION_GRID_SQL = f"""
WITH {_RULE_CTE},
grid AS (SELECT p.prediction, l.label FROM (VALUES (0), (1)) p(prediction),
                                           (VALUES (0), (1)) l(label))
SELECT g.prediction::INTEGER AS prediction, g.label::INTEGER AS label,
       count(s.label)::BIGINT AS rows
FROM grid g LEFT JOIN scored s ON s.prediction = g.prediction AND s.label = g.label
GROUP BY 1, 2
"""

RULE_ACCURACY_SQL = f"WITH {_RULE_CTE} SELECT (tp0 + tp1) / n AS accuracy FROM m"
RULE_ERROR_RATE_SQL = f"WITH {_RULE_CTE} SELECT (n - tp0 - tp1) / n AS error_rate FROM m"
RULE_WEIGHTED_PRECISION_SQL = (
    f"WITH {_RULE_CTE} SELECT (a0 / n) * prec0 + (a1 / n) * prec1 AS weighted_precision FROM m")
RULE_WEIGHTED_RECALL_SQL = (
    f"WITH {_RULE_CTE} SELECT (a0 / n) * rec0 + (a1 / n) * rec1 AS weighted_recall FROM m")
RULE_WEIGHTED_F1_SQL = (
    f"WITH {_RULE_CTE} SELECT (a0 / n) * f1_0 + (a1 / n) * f1_1 AS weighted_f1 FROM m")
HARD_PREDICTION_AUC_SQL = f"""
WITH {_RULE_CTE}
SELECT CASE WHEN a0 = 0 OR a1 = 0 THEN NULL ELSE (tp1 / a1 + tp0 / a0) / 2 END AS auc FROM m
"""


def _corr(y: str, x: str) -> str:
    return f"CASE WHEN isnan(corr({y}, {x})) THEN NULL ELSE corr({y}, {x}) END"


SEVERITY_FEATURE_SCREEN_SQL = f"""
WITH {_SAMPLE_CTE},
r AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, "
    f"{_corr('label::DOUBLE', f'coalesce({c}, 0)::DOUBLE')} AS r FROM sample"
    for c in _FEATURES)})
SELECT feature, r, coalesce(abs(r) > 0.14, false) AS selected FROM r
"""

LABEL_CORRELATIONS_SQL = f"""
WITH {_SAMPLE_CTE}
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", "
    f"{_corr('coalesce(label, 0)::DOUBLE', f'coalesce({c}, 0)::DOUBLE')} AS r_zero, "
    f"{_corr('label::DOUBLE', f'{c}::DOUBLE')} AS r_pairwise FROM sample"
    for c in _FEATURES + ["label"])}
"""

_MODE_COLS = _FEATURES + ["label"]

FEATURE_MODES_SQL = f"""
WITH {_SAMPLE_CTE},
long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::INTEGER AS value FROM sample" for c in _MODE_COLS)}),
freq AS (SELECT "column", value, count(*) AS n FROM long GROUP BY 1, 2),
cols AS (SELECT DISTINCT "column" FROM long),
valid AS (SELECT "column", value, n FROM (
            SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) rn
            FROM freq WHERE value IS NOT NULL AND value <> -1) WHERE rn = 1),
anym AS (SELECT "column", value FROM (
            SELECT *, row_number() OVER (PARTITION BY "column"
                                         ORDER BY n DESC, value ASC NULLS FIRST) rn
            FROM freq) WHERE rn = 1)
SELECT c."column", v.value AS mode_valid, coalesce(v.n, 0)::BIGINT AS valid_rows,
       a.value AS mode_any
FROM cols c LEFT JOIN valid v USING ("column") LEFT JOIN anym a USING ("column")
"""

SENTINEL_AUDIT_SQL = f"""
WITH {_SAMPLE_CTE},
{_modes_cte("sample", "modes", _FEATURES)},
imputed AS ({_imputed_select("sample", "modes", _FEATURES, "label")})
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", "
    f"(SELECT count(*) FROM sample WHERE {c} = -1)::BIGINT AS sentinel_before, "
    f"(SELECT count(*) FROM sample WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"(SELECT count(*) FROM imputed WHERE {c} = -1)::BIGINT AS sentinel_after"
    for c in _MODE_COLS)}
"""

TRAIN_ONLY_IMPUTATION_SQL = f"""
WITH {_SAMPLE_CTE},
marked AS (SELECT *, {_ROW_DRAW_123} < 0.7 AS is_train FROM sample),
train AS (SELECT * FROM marked WHERE is_train),
{_modes_cte("train", "modes", _FEATURES)},
names AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature" for c in _FEATURES)}),
counts AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE is_train AND {c} = -1) AS tr, "
    f"count(*) FILTER (WHERE NOT is_train AND {c} = -1) AS te FROM marked"
    for c in _FEATURES)})
SELECT n.feature, m.mode::INTEGER AS train_mode,
       (CASE WHEN m.mode IS NULL THEN 0 ELSE c.tr END)::BIGINT AS train_replaced,
       (CASE WHEN m.mode IS NULL THEN 0 ELSE c.te END)::BIGINT AS test_replaced
FROM names n JOIN counts c USING (feature) LEFT JOIN modes m ON m."column" = n.feature
"""

FULL_MODE_IMPUTATION_SQL = f"""
WITH merged AS ({MERGED_ROWS_SQL}),
{_modes_cte("merged", "modes", _FEATURES)}
{_imputed_select("merged", "modes", _FEATURES,
                 "Accident_Index, Vehicle_Reference, Casualty_Reference")}
"""

FEATURE_MEANS_BY_LABEL_SQL = f"""
WITH {FEATURE_TABLE_CTE}
{" UNION ALL ".join(
    f"SELECT label, '{c}' AS feature, count({c})::BIGINT AS rows, avg({c}::DOUBLE) AS mean, "
    f"stddev_pop({c}::DOUBLE) AS stddev, min({c})::INTEGER AS min_value, "
    f"max({c})::INTEGER AS max_value FROM cleaned GROUP BY label"
    for c in _FEATURES)}
"""

_CURRENT_CTE = """
current AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY Accident_Index ORDER BY loaded_at DESC) AS rn
  FROM accidents WHERE Accident_Index IS NOT NULL) WHERE rn = 1)
"""

MERGED_ROWS_DEDUPLICATED_SQL = f"""
WITH {_CURRENT_CTE},
v AS (SELECT DISTINCT * FROM vehicles),
c AS (SELECT DISTINCT * FROM casualties)
SELECT a.Accident_Index, v.Vehicle_Reference, c.Casualty_Reference, a.loaded_at,
       a.Accident_Severity, a.Number_of_Vehicles, a.Number_of_Casualties, a.First_Road_Class,
       a.Speed_limit, a.Junction_Detail, a.Light_Conditions, a.Urban_or_Rural_Area,
       a.Did_Police_Officer_Attend_Scene_of_Accident, v.Junction_Location,
       v.Skidding_and_Overturning, v.Hit_Object_off_Carriageway
FROM current a
JOIN v ON v.Accident_Index = a.Accident_Index
JOIN c ON c.Accident_Index = v.Accident_Index AND c.Vehicle_Reference = v.Vehicle_Reference
"""

COLLAPSED_VEHICLE_CODES_SQL = """
SELECT v.Accident_Index, v.Vehicle_Reference,
       CASE WHEN Junction_Detail BETWEEN 1 AND 9 THEN 1 ELSE Junction_Detail END AS Junction_Detail,
       CASE WHEN Junction_Location BETWEEN 1 AND 8 THEN 1 ELSE Junction_Location END AS Junction_Location,
       CASE WHEN Skidding_and_Overturning BETWEEN 1 AND 5 THEN 1 ELSE Skidding_and_Overturning END
           AS Skidding_and_Overturning,
       CASE WHEN Hit_Object_off_Carriageway = -1 OR Hit_Object_off_Carriageway BETWEEN 1 AND 11 THEN 1
            ELSE Hit_Object_off_Carriageway END AS Hit_Object_off_Carriageway
FROM vehicles v JOIN accidents a ON v.Accident_Index = a.Accident_Index
"""
