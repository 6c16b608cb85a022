"""Column expressions that null missing-value tokens and parse raw text.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.config import NULL_TOKENS, SENSOR_TYPE_RECODE, YEAR_TYPO

# A plain decimal number with optional sign and exponent; padding is allowed
# around it. Group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Values at or above this magnitude are rejected so that exact sums in
# decimal(28, 6) cannot overflow.
MAX_MAGNITUDE = 1e22

# day/month/year hour:minute with one- or two-digit fields and a four-digit year.
READING_TS_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"

ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"


def null_tokens(c: Column) -> Column:
    """Null when the text equals a missing-value token exactly."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def recode_sensor_type(c: Column, mapping: dict[str, str] | None = None) -> Column:
    """Whole-value, case-sensitive recode of sensor labels; other text is kept."""
    mapping = SENSOR_TYPE_RECODE if mapping is None else mapping
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def number_or_null(c: Column) -> Column:
    """Double of a plain decimal text (padding allowed), else null; no range check yet."""
    number = F.regexp_extract(c, NUMBER_PATTERN, 1)
    return F.when(c.rlike(NUMBER_PATTERN), number.try_cast("double"))


def bounded(value: Column) -> Column:
    """The value when its magnitude is below 1e22, else null."""
    return F.when(F.abs(value) < F.lit(MAX_MAGNITUDE), value)


def coerce_numeric(c: Column) -> Column:
    """Double value of a plain decimal text, else null.

    Commas, percent signs, underscores, hex, NaN and infinities are all
    rejected, as are magnitudes of 1e22 or more. Over large inputs prefer
    with_coerced_value, which evaluates the text match once per row.
    """
    return bounded(number_or_null(c))


def repair_reading_ts_text(c: Column) -> Column:
    """Fix the year typo, strip Unicode white space at both ends and collapse inner runs."""
    fixed = F.replace(c, F.lit(YEAR_TYPO[0]), F.lit(YEAR_TYPO[1]))
    stripped = F.regexp_replace(fixed, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, r"(?U)\s+", " ")


# The repaired-text rule as one pattern over the text after the year fix:
# white space at both ends is stripped and the inner run between date and
# time may be any Unicode white space.
_PADDED_TS_PATTERN = r"^(?U)\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}\s*$"


def reading_ts_fields(c: Column) -> Column:
    """[day, month, year, hour, minute] of a reading time text, or null when malformed."""
    fixed = F.replace(c, F.lit(YEAR_TYPO[0]), F.lit(YEAR_TYPO[1]))
    digits = F.regexp_extract_all(fixed, F.lit("[0-9]+"), 0).cast("array<int>")
    return F.when(fixed.rlike(_PADDED_TS_PATTERN), digits)


def timestamp_from_fields(fields: Column) -> Column:
    """Local timestamp without zone from [day, month, year, hour, minute]; null if impossible."""
    return F.try_make_timestamp_ntz(
        fields[2], fields[1], fields[0], fields[3], fields[4], F.lit(0).cast("decimal(16,6)")
    )


def parse_reading_ts(c: Column) -> Column:
    """Local timestamp (no zone) of d/M/yyyy H:m text after repair, else null.

    Built from the captured fields with try_make_timestamp_ntz, so the session
    time zone plays no part and impossible dates or times give null. Over
    large inputs prefer with_parsed_reading_ts, which matches the text once.
    """
    return timestamp_from_fields(reading_ts_fields(c))


def with_coerced_value(df: DataFrame, source: str, target: str) -> DataFrame:
    """Adds `target`, the coerced number of text column `source`.

    The text is matched in its own projection, so the optimizer keeps the
    match to one evaluation per row instead of repeating it in each use.
    """
    tmp = f"_{target}_num"
    staged = df.withColumn(tmp, number_or_null(F.col(source)))
    return staged.withColumn(target, bounded(F.col(tmp))).drop(tmp)


def with_parsed_reading_ts(df: DataFrame, source: str, target: str) -> DataFrame:
    """Adds `target`, the parsed reading time of text column `source` (one match per row)."""
    tmp = f"_{target}_fields"
    staged = df.withColumn(tmp, reading_ts_fields(F.col(source)))
    return staged.withColumn(target, timestamp_from_fields(F.col(tmp))).drop(tmp)


def parse_iso_date(c: Column) -> Column:
    """Date of text of exactly the form yyyy-MM-dd naming a real day, else null."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def iso_date_is_valid(c: Column) -> Column:
    """True for null text or a real yyyy-MM-dd date; false for other text."""
    return c.isNull() | parse_iso_date(c).isNotNull()
