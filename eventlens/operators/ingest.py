"""Ingestion: raw lines and topic records to typed rows, and their quarantine.

Sensor lines are ``id,ts,tp``; behaviour records carry ``user_id,item_id,
category_id,behavior,ts``. Fields are split at every comma with trailing empty
fields dropped. A line with the wrong number of fields is dropped (or becomes
a sentinel reading); a right-sized line with a bad number fails the job unless
``on_bad_number="drop"``. Every rejected line can be set aside with its reason
by the quarantine functions, so parsed rows and quarantine together hold each
input row exactly once.

All of it is stateless, row-local Spark SQL: it pipelines into the scan with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.formatting import utc_date_time
from eventlens.functions.parsing import decode_utf8, evaluate_once, field, parse_double, parse_integer, split_fields

BAD_NUMBER_MODES = ("fail", "drop")

# Sentinel reading for a sensor line with the wrong number of fields.
SENTINEL_ID = "error"
SENTINEL_TS = 0
SENTINEL_TP = 0.0

# Quarantine reasons.
REASON_NULL_VALUE = "null_value"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"


def _check_mode(on_bad_number: str) -> None:
    if on_bad_number not in BAD_NUMBER_MODES:
        raise ValueError(f"on_bad_number must be one of {BAD_NUMBER_MODES}")


def _guard(df: DataFrame, bad: Column, on_bad_number: str, what: Column) -> DataFrame:
    """Drop rows where ``bad`` holds, or fail the job on the first such row.

    The check is a filter so that column pruning can never remove it."""
    if on_bad_number == "drop":
        return df.where(~bad)
    failure = F.raise_error(F.concat(F.lit("bad number in "), what))
    return df.where(F.when(bad, failure.isNull()).otherwise(F.lit(True)))


# --------------------------------------------------------------------------- sensors


def _typed_readings(lines: DataFrame, line_col: str, carry: Sequence[str]) -> DataFrame:
    """``(*carry, _line, _n, id, ts, tp)``: each line split once and its fields
    typed once (``ts``/``tp`` null when not a number)."""
    split = evaluate_once(lines, [*carry, line_col], {"_fields": split_fields(F.col(line_col))})
    f = F.col("_fields")
    return evaluate_once(split, [*carry], {
        "_line": F.col(line_col),
        "_n": F.size(f),
        "id": field(f, 1),
        "ts": parse_integer(field(f, 2)),
        "tp": parse_double(field(f, 3)),
    })


def _bad_reading() -> Column:
    return (F.col("_n") == 3) & (F.col("ts").isNull() | F.col("tp").isNull())


def ingest_readings(
    lines: DataFrame,
    line_col: str = "line",
    on_bad_number: str = "fail",
    carry: Sequence[str] = ("seq",),
) -> DataFrame:
    """Typed sensor readings ``(*carry, id, ts, tp)`` from raw lines.

    Keeps lines with exactly three fields; ``id`` is kept as written, ``ts`` is
    a 64-bit integer and ``tp`` a double (NaN and infinities allowed)."""
    _check_mode(on_bad_number)
    typed = _typed_readings(lines, line_col, carry).where(F.col("_n") == 3)
    typed = _guard(typed, _bad_reading(), on_bad_number, F.col("_line"))
    return typed.select(*carry, "id", "ts", "tp")


def ingest_readings_sentinel(
    lines: DataFrame,
    line_col: str = "line",
    on_bad_number: str = "fail",
    carry: Sequence[str] = ("seq",),
) -> DataFrame:
    """As :func:`ingest_readings`, but a line with the wrong number of fields
    becomes the reading ``("error", 0, 0.0)`` so that no line is lost."""
    _check_mode(on_bad_number)
    typed = _guard(_typed_readings(lines, line_col, carry), _bad_reading(), on_bad_number, F.col("_line"))
    three = F.col("_n") == 3
    return typed.select(
        *carry,
        F.when(three, F.col("id")).otherwise(F.lit(SENTINEL_ID)).alias("id"),
        F.when(three, F.col("ts")).otherwise(F.lit(SENTINEL_TS).cast("bigint")).alias("ts"),
        F.when(three, F.col("tp")).otherwise(F.lit(SENTINEL_TP)).alias("tp"),
    )


def sensor_line_quarantine(lines: DataFrame, line_col: str = "line", carry: Sequence[str] = ("seq",)) -> DataFrame:
    """Every line that :func:`ingest_readings` rejects: ``(*carry, line, reason)``
    with reason ``field_count`` or ``bad_number``."""
    reason = (
        F.when(F.col("_n") != 3, F.lit(REASON_FIELD_COUNT))
        .when(_bad_reading(), F.lit(REASON_BAD_NUMBER))
    )
    typed = _typed_readings(lines, line_col, carry)
    return typed.select(*carry, F.col("_line").alias("line"), reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- behaviour

BEHAVIOR_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "ts", "date_str")


def decode_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Replace the binary record value by its UTF-8 text (invalid bytes become
    U+FFFD, null stays null)."""
    return records.withColumn(value_col, decode_utf8(F.col(value_col)))


def _typed_behavior(records: DataFrame, value_col: str, carry: Sequence[str]) -> DataFrame:
    """``(*carry, _text, _n, user_id, item_id, category_id, behavior, ts)``:
    each value decoded and split once, and its fields typed once."""
    text = evaluate_once(records, list(carry), {"_text": decode_utf8(F.col(value_col))})
    split = evaluate_once(text, [*carry, "_text"], {"_fields": split_fields(F.col("_text"))})
    f = F.col("_fields")
    return evaluate_once(split, [*carry, "_text"], {
        "_n": F.coalesce(F.size(f), F.lit(-1)),
        "user_id": parse_integer(field(f, 1)),
        "item_id": parse_integer(field(f, 2)),
        "category_id": parse_integer(field(f, 3), "int"),
        "behavior": field(f, 4),
        "ts": parse_integer(field(f, 5)),
    })


def _bad_behavior() -> Column:
    numbers = [F.col(c) for c in ("user_id", "item_id", "category_id", "ts")]
    missing = numbers[0].isNull()
    for c in numbers[1:]:
        missing = missing | c.isNull()
    return (F.col("_n") == 5) & missing


def ingest_user_behavior(
    records: DataFrame,
    value_col: str = "value",
    on_bad_number: str = "fail",
    carry: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Typed user-behaviour records from topic records with a binary value:
    ``(*carry, user_id, item_id, category_id, behavior, ts, date_str)``.

    Null values and values without exactly five fields give no row.
    ``behavior`` is kept as written and ``date_str`` is ``ts`` formatted
    ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    _check_mode(on_bad_number)
    typed = _typed_behavior(records, value_col, carry).where(F.col("_n") == 5)
    typed = _guard(typed, _bad_behavior(), on_bad_number, F.col("_text"))
    return typed.select(*carry, "user_id", "item_id", "category_id", "behavior", "ts",
                        utc_date_time(F.col("ts")).alias("date_str"))


def behavior_line_quarantine(
    records: DataFrame,
    value_col: str = "value",
    carry: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Every record that :func:`ingest_user_behavior` rejects:
    ``(*carry, value, reason)`` with the decoded value and reason
    ``null_value``, ``field_count`` or ``bad_number``."""
    reason = (
        F.when(F.col("_text").isNull(), F.lit(REASON_NULL_VALUE))
        .when(F.col("_n") != 5, F.lit(REASON_FIELD_COUNT))
        .when(_bad_behavior(), F.lit(REASON_BAD_NUMBER))
    )
    typed = _typed_behavior(records, value_col, carry)
    return typed.select(*carry, F.col("_text").alias("value"), reason.alias("reason")).where(F.col("reason").isNotNull())
