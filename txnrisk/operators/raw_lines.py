"""Typed rows and rejects from the lines of landed CSV objects.

A landed object is held as one row per line: ``object_key``, ``line_no``
(1-based), ``line`` and ``landed_at``. Parsing is a single narrow
projection, so it runs in one pass without a shuffle however the lines are
partitioned. Line 1 of every object is a header and is skipped whatever it
holds; fields bind by position to ``Time, V1..V28, Amount, Class``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import EXPECTED_HEADER, FEATURES, LABEL, RAW_PREFIX
from txnrisk.functions.features import features_usable, label_valid

N_FIELDS = len(EXPECTED_HEADER)


# One CSV field after spaces and one pair of double quotes around it are removed.
_NUMBER = (r"(?:[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
           r"|NaN|-?Inf(?:inity)?)?")
_INTEGER = r"(?:[+-]?[0-9]+)?"


def _quoted(value: str) -> str:
    # Atomic: a field never gives back characters, so a failing line fails fast. Of two
    # spellings that begin alike, the longer one must come first.
    return f'(?> *+(?:" *+{value} *+"|{value}) *+)'


# A value training can use: a number or an infinity, never empty or NaN.
_USABLE = (r"(?:[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
           r"|-?Inf(?:inity)?)")
# A label that reads as 0 or 1.
_BINARY = r"(?:[+]?0*1|[+-]?0+)"

# The first 30 fields are numbers (or empty); the whole line is 30 numbers and a label.
NUMBERS_PREFIX = f"^(?:{_quoted(_NUMBER)},){{{N_FIELDS - 1}}}"
WHOLE_LINE = f"{NUMBERS_PREFIX}{_quoted(_INTEGER)}$"
# A line training can use: 30 usable values and a label of 0 or 1.
VALID_LINE = f"^(?:{_quoted(_USABLE)},){{{N_FIELDS - 1}}}{_quoted(_BINARY)}$"


def line_text(line: F.Column) -> F.Column:
    """A line without the carriage return at its end."""
    return F.when(F.contains(line, F.lit("\r")), F.regexp_replace(line, "\r$", "")).otherwise(line)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor blank, told apart without parsing them."""
    return lines.filter(~F.coalesce((F.col("line_no") == 1) | (line_text(F.col("line")) == ""), F.lit(False)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``kind`` ('header', 'blank', 'kept', 'rejected'), ``field_count``
    and ``reason`` to every line.

    A line is judged with anchored regular expressions over the whole text (fields cannot
    hold commas, so the pattern also fixes the field count). A line that training can use
    needs only one of them, which comes first; all other columns follow from that verdict.
    """
    staged = lines.withColumn("text", line_text(F.col("line")))
    field_count = (F.length("text") - F.length(F.replace(F.col("text"), F.lit(","), F.lit(""))) + 1)
    label = F.when(F.col("text") != "", _bare(F.substring_index("text", ",", -1)))
    label_fits = F.when(F.col("text").rlike(WHOLE_LINE),
                        (label == "") | label.try_cast("int").isNotNull())
    verdict = (F.when(F.col("text").rlike(VALID_LINE), F.lit("valid"))
               .when(field_count != N_FIELDS, F.lit("field_count"))
               .when(~F.col("text").rlike(NUMBERS_PREFIX), F.lit("bad_number"))
               .when(~F.coalesce(label_fits, F.lit(False)), F.lit("bad_label"))
               .otherwise(F.lit("unusable")))
    judged = staged.withColumn("_verdict", verdict)
    fits = F.col("_verdict").isin("valid", "unusable")
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.col("text") == "", F.lit("blank"))
            .when(fits, F.lit("kept"))
            .otherwise(F.lit("rejected")))
    return (judged.withColumn("field_count", field_count.cast("int"))
            .withColumn("reason", F.when(~fits, F.col("_verdict"))).withColumn("kind", kind)
            .withColumn("valid", (F.col("kind") == "kept") & (F.col("_verdict") == "valid"))
            .withColumn("label", F.when(F.col("kind") == "kept", label.try_cast("int")))
            .drop("_verdict"))


def _bare(fields: F.Column) -> F.Column:
    """Validated fields without their spaces and quotes, which can only surround them."""
    return F.replace(F.replace(fields, F.lit('"'), F.lit("")), F.lit(" "), F.lit(""))


def typed_values() -> list[tuple[str, F.Column]]:
    """Name and unaliased value of the 31 typed columns of a kept line."""
    parts = F.split(_bare(F.col("text")), ",", -1)
    values = [(name, F.get(parts, i).try_cast("double"))
              for i, name in enumerate(FEATURES)]
    label_text = F.get(parts, N_FIELDS - 1)
    values.append((LABEL, F.when(label_text != "", label_text.try_cast("int"))))
    return values


def typed_columns() -> list[F.Column]:
    """The 31 typed columns of a kept line, read from its text."""
    return [value.alias(name) for name, value in typed_values()]


def raw_only(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("object_key").startswith(RAW_PREFIX))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed data rows: ``object_key, line_no``, any ``keep`` columns, then the
    31 typed columns. Repeated lines stay repeated; null, NaN and infinite
    values are kept as read."""
    classified = classify_lines(lines).filter(F.col("kind") == "kept")
    return classified.select("object_key", "line_no", *keep, *typed_columns())


def named_columns(text: F.Column) -> F.Column:
    """Fields of a header line in lower case, without the spaces and quotes around them."""
    return F.transform(F.split(text, ",", -1),
                       lambda x: F.lower(F.trim(F.regexp_replace(F.trim(x), r'^"(.*)"$', "$1"))))


def misread_lines(lines: DataFrame) -> DataFrame:
    """Rows that reading by position skips or gets wrong: ``object_key, line_no, cause`` and the typed columns.

    'first_line' is data on line 1 of an object without a header. 'column_order' is data below a header that
    names the columns in another order; its fields are put into the usual order, then read like any others.
    """
    first = (classify_lines(lines.filter("line_no = 1")).filter("reason IS NULL")
             .select("object_key", "line_no", F.lit("first_line").alias("cause"), *typed_columns()))

    usual = F.array(*[F.lit(n.lower()) for n in EXPECTED_HEADER])
    plain = F.regexp_replace("line", "\r$", "")
    headers = (lines.filter("line_no = 1").select("object_key", named_columns(plain).alias("names"))
               .filter((F.array_sort("names") == F.array_sort(usual)) & (F.col("names") != usual))
               .select("object_key", F.transform(usual, lambda n: F.array_position("names", n).cast("int") - 1)
                       .alias("places")).distinct())
    ordered = (lines.filter("line_no > 1").withColumn("fields", F.split(plain, ",", -1))
               .filter(F.size("fields") == N_FIELDS).join(headers, "object_key")
               .withColumn("line", F.array_join(F.transform("places", lambda i: F.get("fields", i)), ",")))
    return first.unionByName(parse_lines(ordered).withColumn("cause", F.lit("column_order")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-blank lines the fixed-schema read rejects, with the reason."""
    classified = classify_lines(lines).filter(F.col("kind") == "rejected")
    return classified.select("object_key", "line_no", F.col("text").alias("line"),
                             "field_count", "reason")


def valid_row() -> F.Column:
    """A parsed row that training can use."""
    return features_usable() & label_valid()


def per_object_counts(lines: DataFrame) -> DataFrame:
    """One row per object: lines, blank, kept, rejected and valid counts.

    Counting is a single hash aggregate keyed by object; its partial step
    runs before the shuffle, so an object holding many lines costs one
    partial row per task. Validity and label come from the line text, so no
    typed value is computed.
    """
    c = classify_lines(lines)
    kind, valid = F.col("kind"), F.col("valid")
    return (c.groupBy("object_key")
            .agg(F.min("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(kind == "blank", 1)).alias("blank_lines"),
                 F.count(F.when(kind == "kept", 1)).alias("kept_rows"),
                 F.count(F.when(kind == "rejected", 1)).alias("rejected_lines"),
                 F.count(F.when(valid, 1)).alias("valid_rows"),
                 F.count(F.when(valid & (F.col("label") == 0), 1)).alias("n_genuine"),
                 F.count(F.when(valid & (F.col("label") == 1), 1)).alias("n_fraud")))
