"""Jobs over landed CSV objects held as lines (the ``txn_lines`` table).

Every job here reads the lines once and works with narrow projections and
hash aggregates keyed by object, line text or month. Aggregates use
partial (map-side) aggregation, so a hot object or a heavily repeated line
is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import EXPECTED_HEADER, FEATURES, LABEL
from txnrisk.functions.times import utc_month
from txnrisk.functions.numbers import CSV_SPECIALS, DECIMAL_PATTERN
from txnrisk.operators import raw_lines as rl
from txnrisk.session import run_dir
from txnrisk.sources import tables


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every object under raw/."""
    return rl.raw_only(tables.txn_lines(spark, base))


# ---------------------------------------------------------------- parsing

def parse_raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed data rows of all landed objects under raw/, with lineage."""
    return rl.parse_lines(landed_lines(spark, base))


def quarantine_malformed_lines(spark: SparkSession, base: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Rejected lines with the first reason, written to a quarantine table kept
    apart from good rows; returns the written table."""
    rejects = rl.rejected_lines(landed_lines(spark, base))
    path = quarantine_path or f"{run_dir(spark, 'quarantine')}/malformed_lines"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_misread_objects(spark: SparkSession, base: str) -> DataFrame:
    """Transactions that the fixed-schema read loses or misreads, with their values in the right columns."""
    return rl.misread_lines(landed_lines(spark, base))


# ------------------------------------------------------------ per object

def landed_file_row_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = rl.per_object_counts(landed_lines(spark, base))
    return counts.select("object_key", "landed_at", "lines", "blank_lines", "kept_rows",
                         "rejected_lines", "valid_rows",
                         (F.col("kept_rows") == 0).alias("no_rows"))


def class_balance_by_file(spark: SparkSession, base: str) -> DataFrame:
    counts = rl.per_object_counts(landed_lines(spark, base))
    total = F.col("n_genuine") + F.col("n_fraud")
    return counts.select(
        "object_key", "n_genuine", "n_fraud",
        F.when(total > 0, F.col("n_fraud") / total).alias("fraud_share"),
        ((F.col("n_genuine") > 0) & (F.col("n_fraud") > 0)).alias("trainable"))


def csv_header_audit(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on each object's first line against the expected header."""
    lines = landed_lines(spark, base)
    first = (lines.groupBy("object_key")
             .agg(F.min_by("line", "line_no").alias("line")))
    first_line = F.regexp_replace(F.col("line"), "\r$", "")
    names = F.transform(F.split(F.col("first_line"), ",", -1),
                        lambda x: F.trim(F.regexp_replace(F.trim(x), r'^"(.*)"$', "$1")))
    expected = F.array(*[F.lit(n) for n in EXPECTED_HEADER])
    expected_lower = F.array(*[F.lit(n.lower()) for n in EXPECTED_HEADER])
    lower = F.transform(F.col("names"), F.lower)
    specials = ", ".join(f"'{s}'" for s in CSV_SPECIALS)
    all_numeric = F.expr(
        f"forall(names, x -> x = '' OR x RLIKE '^{DECIMAL_PATTERN}$' OR x IN ({specials}))")
    verdict = (F.when(F.col("names") == expected, F.lit("exact"))
               .when(lower == expected_lower, F.lit("case"))
               .when(F.array_sort(lower) == F.array_sort(expected_lower), F.lit("reordered"))
               .when(all_numeric, F.lit("missing"))
               .otherwise(F.lit("other")))
    return (first.select("object_key", first_line.alias("first_line"))
            .withColumn("names", names)
            .select("object_key", "first_line", verdict.alias("verdict")))


# ------------------------------------------------------------ line level

def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed data lines occurring more than once across all objects."""
    kept = (rl.classify_lines(landed_lines(spark, base))
            .filter(F.col("kind") == "kept")
            .select("object_key", "line_no", F.col("text").alias("line")))
    # Only lines whose hash occurs again are grouped by their text.
    again = (kept.groupBy(F.xxhash64("line").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("hash"))
    first = F.min(F.struct("object_key", "line_no"))
    return (kept.withColumn("hash", F.xxhash64("line")).join(again, "hash", "left_semi")
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("object_key").alias("objects"),
                 first.alias("first"))
            .filter(F.col("occurrences") >= 2)
            .select("line", "occurrences", "objects",
                    F.col("first.object_key").alias("first_key"),
                    F.col("first.line_no").alias("first_line_no")))


def raw_rows_typed_table(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """One row per distinct well-formed data row with its copy count, written as
    Parquet (replacing an earlier copy) and read back."""
    rows = rl.parse_lines(landed_lines(spark, base))
    cols = [*FEATURES, LABEL]
    # Grouping treats null as equal to null and normalises NaN, so equal rows meet.
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    path = out_path or f"{run_dir(spark, 'raw_rows_typed')}/table"
    distinct.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- monthly

def _monthly(spark: SparkSession, base: str) -> DataFrame:
    counts = rl.per_object_counts(landed_lines(spark, base))
    return counts.withColumn("landed_month", utc_month(F.col("landed_at")))


def landed_volume_by_month(spark: SparkSession, base: str) -> DataFrame:
    per_object = _monthly(spark, base)
    named = [F.regexp_extract("object_key", r"^raw/([0-9]{4})/([0-9]{2})/", i).try_cast("int") for i in (1, 2)]
    key_month = F.when(named[1].between(1, 12), named[0] * 12 + named[1])
    late = F.coalesce(key_month < F.year("landed_month") * 12 + F.month("landed_month"), F.lit(False))
    return (per_object.groupBy("landed_month")
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.sum("lines").alias("lines"),
                 F.sum("kept_rows").alias("kept_rows"),
                 F.count(F.when(late, 1)).alias("late_objects")))


def quarantine_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    per_object = _monthly(spark, base)
    agg = (per_object.groupBy("landed_month")
           .agg(F.sum("kept_rows").alias("kept_rows"),
                F.sum("rejected_lines").alias("rejected_lines"),
                F.sum(F.col("kept_rows") - F.col("valid_rows")).alias("invalid_rows")))
    divisor = F.col("kept_rows") + F.col("rejected_lines")
    return agg.select("landed_month", "kept_rows", "rejected_lines", "invalid_rows",
                      F.when(divisor > 0, (F.col("rejected_lines") + F.col("invalid_rows"))
                             / divisor).alias("bad_share"))


# ------------------------------------------------------ reference SQL (DuckDB)

_NUM_RE = DECIMAL_PATTERN
_SPECIALS_SQL = ", ".join(f"'{s}'" for s in CSV_SPECIALS)


def _duck_double(x: str) -> str:
    return (f"CASE WHEN {x} = '' THEN NULL WHEN {x} = 'NaN' THEN 'nan'::DOUBLE "
            f"WHEN {x} IN ('Inf', 'Infinity') THEN 'inf'::DOUBLE "
            f"WHEN {x} IN ('-Inf', '-Infinity') THEN '-inf'::DOUBLE ELSE TRY_CAST({x} AS DOUBLE) END")


# Lines of raw/ objects classified as header, blank, kept or a rejection reason.
CLASSIFIED_LINES_CTE = f"""
classified AS (
  SELECT object_key, line_no, landed_at, text, fields, len(fields) AS n,
    CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'blank'
         WHEN len(fields) <> 31 THEN 'field_count'
         WHEN NOT list_bool_and(list_transform(fields[1:30], lambda x: x = ''
              OR regexp_full_match(x, '{_NUM_RE}') OR x IN ({_SPECIALS_SQL}))) THEN 'bad_number'
         WHEN NOT (fields[31] = '' OR (regexp_full_match(fields[31], '[+-]?[0-9]+')
              AND TRY_CAST(fields[31] AS INTEGER) IS NOT NULL)) THEN 'bad_label'
         ELSE 'kept' END AS kind
  FROM (SELECT object_key, line_no, landed_at, text,
          list_transform(string_split(text, ','),
                         lambda x: trim(regexp_replace(trim(x), '^"(.*)"$', '\\1'))) AS fields
        FROM (SELECT object_key, line_no, landed_at, regexp_replace(line, '\\r$', '') AS text
              FROM txn_lines WHERE starts_with(object_key, 'raw/')))
),
parsed AS (
  SELECT object_key, line_no, landed_at, text,
    {", ".join(f"{_duck_double(f'fields[{i + 1}]')} AS {name}" for i, name in enumerate(FEATURES))},
    CASE WHEN fields[31] = '' THEN NULL ELSE TRY_CAST(fields[31] AS INTEGER) END AS Class
  FROM classified WHERE kind = 'kept'
)"""

_VALID_SQL = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES) + \
    " AND Class IN (0, 1)"

PARSE_RAW_LINES_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT object_key, line_no, {", ".join(FEATURES)}, Class FROM parsed"""

QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT object_key, line_no, text AS line, CAST(n AS INTEGER) AS field_count, kind AS reason
FROM classified WHERE kind IN ('field_count', 'bad_number', 'bad_label')"""

_PER_OBJECT_SQL = f"""WITH {CLASSIFIED_LINES_CTE},
valid AS (SELECT object_key, line_no, Class FROM parsed WHERE {_VALID_SQL}),
per_object AS (
  SELECT c.object_key, min(c.landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
    count(*) FILTER (WHERE kind = 'kept') AS kept_rows,
    count(*) FILTER (WHERE kind IN ('field_count', 'bad_number', 'bad_label')) AS rejected_lines,
    count(v.line_no) AS valid_rows,
    count(v.line_no) FILTER (WHERE v.Class = 0) AS n_genuine,
    count(v.line_no) FILTER (WHERE v.Class = 1) AS n_fraud
  FROM classified c LEFT JOIN valid v ON c.object_key = v.object_key AND c.line_no = v.line_no
  GROUP BY c.object_key)"""

LANDED_FILE_ROW_COUNTS_SQL = f"""{_PER_OBJECT_SQL}
SELECT object_key, landed_at, lines, blank_lines, kept_rows, rejected_lines, valid_rows,
       kept_rows = 0 AS no_rows FROM per_object"""

CLASS_BALANCE_BY_FILE_SQL = f"""{_PER_OBJECT_SQL}
SELECT object_key, n_genuine, n_fraud,
  CASE WHEN n_genuine + n_fraud > 0 THEN n_fraud / (n_genuine + n_fraud) END AS fraud_share,
  n_genuine > 0 AND n_fraud > 0 AS trainable FROM per_object"""

_HEADER_LIST = "[" + ", ".join(f"'{n}'" for n in EXPECTED_HEADER) + "]"
_HEADER_LOWER = "[" + ", ".join(f"'{n.lower()}'" for n in EXPECTED_HEADER) + "]"

CSV_HEADER_AUDIT_SQL = f"""
WITH first AS (
  SELECT object_key, regexp_replace(arg_min(line, line_no), '\\r$', '') AS first_line
  FROM txn_lines WHERE starts_with(object_key, 'raw/') GROUP BY object_key),
named AS (
  SELECT object_key, first_line,
    list_transform(string_split(first_line, ','),
                   lambda x: trim(regexp_replace(trim(x), '^"(.*)"$', '\\1'))) AS names FROM first)
SELECT object_key, first_line,
  CASE WHEN names = {_HEADER_LIST} THEN 'exact'
       WHEN list_transform(names, lambda x: lower(x)) = {_HEADER_LOWER} THEN 'case'
       WHEN list_sort(list_transform(names, lambda x: lower(x))) = list_sort({_HEADER_LOWER}) THEN 'reordered'
       WHEN list_bool_and(list_transform(names, lambda x: x = '' OR regexp_full_match(x, '{_NUM_RE}')
            OR x IN ({_SPECIALS_SQL}))) THEN 'missing'
       ELSE 'other' END AS verdict
FROM named"""

# Lines to repair get numbers one higher, so that the statement above takes none of them for a header.
REPAIR_MISREAD_OBJECTS_SQL = f"""
WITH split AS (
  SELECT object_key, line_no, landed_at, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts
  FROM main.txn_lines),
heads AS (
  SELECT object_key, list_transform(parts, lambda x: lower(trim(regexp_replace(trim(x), '^"(.*)"$', '\\1')))) AS names
  FROM split WHERE line_no = 1),
reordered AS (
  SELECT object_key, names FROM heads
  WHERE list_sort(names) = list_sort({_HEADER_LOWER}) AND names <> {_HEADER_LOWER}),
txn_lines AS (
  SELECT object_key, line_no + 1 AS line_no, landed_at, line FROM split WHERE line_no = 1
  UNION ALL
  SELECT object_key, line_no + 1, landed_at,
    array_to_string(list_transform({_HEADER_LOWER}, lambda n: parts[list_position(names, n)]), ',')
  FROM split JOIN reordered USING (object_key) WHERE line_no > 1 AND len(parts) = 31),
{CLASSIFIED_LINES_CTE}
SELECT object_key, line_no - 1 AS line_no, CASE line_no WHEN 2 THEN 'first_line' ELSE 'column_order' END AS cause,
  {", ".join(FEATURES)}, Class FROM parsed"""

DUPLICATE_LINE_REPORT_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT text AS line, count(*) AS occurrences, count(DISTINCT object_key) AS objects,
  arg_min(object_key, (object_key, line_no)) AS first_key,
  arg_min(line_no, (object_key, line_no)) AS first_line_no
FROM classified WHERE kind = 'kept' GROUP BY text HAVING count(*) >= 2"""

RAW_ROWS_TYPED_TABLE_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT {", ".join(FEATURES)}, Class, count(*) AS copies
FROM parsed GROUP BY ALL"""

LANDED_VOLUME_BY_MONTH_SQL = f"""{_PER_OBJECT_SQL},
m AS (SELECT *, CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS landed_month,
        CASE WHEN regexp_matches(object_key, '^raw/[0-9]{{4}}/[0-9]{{2}}/')
             THEN make_date(CAST(substr(object_key, 5, 4) AS INTEGER),
                            CAST(substr(object_key, 10, 2) AS INTEGER), 1) END AS key_month
      FROM per_object)
SELECT landed_month, count(*) AS objects, sum(lines)::BIGINT AS lines,
  sum(kept_rows)::BIGINT AS kept_rows,
  count(*) FILTER (WHERE key_month < landed_month) AS late_objects
FROM m GROUP BY landed_month"""

QUARANTINE_SHARE_BY_MONTH_SQL = f"""{_PER_OBJECT_SQL},
m AS (SELECT CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS landed_month,
        sum(kept_rows)::BIGINT AS kept_rows, sum(rejected_lines)::BIGINT AS rejected_lines,
        sum(kept_rows - valid_rows)::BIGINT AS invalid_rows
      FROM per_object GROUP BY 1)
SELECT landed_month, kept_rows, rejected_lines, invalid_rows,
  CASE WHEN kept_rows + rejected_lines > 0
       THEN (rejected_lines + invalid_rows) / (kept_rows + rejected_lines) END AS bad_share
FROM m"""
