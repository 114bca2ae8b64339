"""Parse JSON feed files, which are arrays of objects with ``period`` and ``value`` fields.

Each file is parsed and validated within a single row, so accepting or rejecting a whole file needs no shuffle.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    element_at,
    explode,
    forall,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from coldspot.functions.binding import let, with_column_once
from coldspot.functions.json_text import (
    parse_fields_exact,
    prefix_json_strings,
    infer_json_type,
    parse_objects,
    quote_numbers,
)
from coldspot.functions.text import parse_feed_date, parse_number

# Unlike strings, variants distinguish a missing field from null, and 0 from "0".
ELEMENT_SCHEMA = "struct<period: variant, value: variant>"
# A Unicode-escaped lowercase letter, which can prevent quote_numbers from matching a field name.
_ESCAPED_LETTER = r"\\u00[67]"


def parse_feeds(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its parsed readings and validation result.

    ``readings`` holds ``element_no``, ``date`` and ``value`` for each non-blank element; ``blanks`` counts the rest.
    ``reason`` is null for a valid file; otherwise ``position`` and ``bad_elements`` locate and count the errors.
    Only files that the fast parser rejects or might misparse fall back to the exact Python parser.
    """
    fast_parse, exact_parse, readings, error = _build_parser_expressions()
    fast_parsed = with_column_once(files, "elements", fast_parse)
    fallback = fast_parsed.withColumn(
        "content", when(col("elements").isNull(), col("content"))
    )
    parsed = with_column_once(
        fallback.withColumn("elements", coalesce("elements", exact_parse)),
        "readings",
        readings,
    )
    blank_count = (array_size("elements") - array_size("readings")).alias("blanks")
    return parsed.select("*", blank_count, inline(array(error))).drop(
        "content", "elements"
    )


def explode_valid_readings(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per reading in the valid files, with the given file-level columns."""
    return (
        parsed.filter(col("reason").isNull())
        .select(*columns, inline("readings"))
        .drop("complete")
    )


def count_field_types(files: DataFrame) -> DataFrame:
    """Replace ``content`` with one row per ``field_name`` and ``json_type``, with its count in ``elements``.

    Files that are not arrays of objects produce no rows. A file's elements have very few distinct shapes, so
    they are aggregated by shape before being exploded into fields.
    """
    columns = [name for name in files.columns if name != "content"]
    objects = parse_objects(prefix_json_strings(col("content")), "map<string, string>")
    elements = files.select(*columns, explode(objects).alias("fields"))
    first_chars = transform(map_values("fields"), lambda value: substring(value, 1, 1))
    shape_counts = elements.groupBy(
        *columns, map_keys("fields").alias("names"), first_chars.alias("initials")
    ).count()
    fields = shape_counts.select("*", explode(array_distinct("names")).alias("name"))
    position_from_end = array_position(reverse("names"), col("name")).cast("int")
    return fields.groupBy(
        *columns,
        substr("name", lit(2)).alias("field_name"),
        infer_json_type(element_at("initials", -position_from_end)).alias("json_type"),
    ).agg(F.sum("count").alias("elements"))


@cache
def _build_parser_expressions() -> tuple[Column, Column, Column, Column]:
    """Build the fast parse, exact parse, readings and error expressions. Cached for reuse across micro-batches."""
    content = col("content")
    fast_parse = when(
        ~content.rlike(_ESCAPED_LETTER),
        parse_objects(quote_numbers(content, "value"), ELEMENT_SCHEMA),
    )
    error = when(_are_readings_valid(col("readings")), None).otherwise(
        _most_severe_error(col("readings"))
    )
    return (
        fast_parse,
        parse_fields_exact(content, "period", "value"),
        array_compact(transform("elements", _parse_reading)),
        error,
    )


def _parse_reading(element: Column, index: Column) -> Column:
    """Parse an element into a typed struct, or return null if the provider left it blank."""
    period = element["period"]
    value = element["value"]

    def build_reading(raw_fields: Column) -> Column:
        is_blank_period = period.isNotNull() & (coalesce(raw_fields[0], lit("")) == "")
        is_blank_value = value.isNotNull() & (coalesce(raw_fields[1], lit("")) == "")
        is_numeric_zero = raw_fields[1].isin("0", "0.0", "-0.0") & (
            schema_of_variant(value) != "STRING"
        )
        reading = struct(
            (index + 1).alias("element_no"),
            parse_feed_date(raw_fields[0]).alias("date"),
            parse_number(raw_fields[1]).alias("value"),
            (period.isNotNull() & value.isNotNull()).alias("complete"),
        )
        return when(is_blank_period | is_blank_value | is_numeric_zero, None).otherwise(
            reading
        )

    return let(
        array(period.try_cast("string"), value.try_cast("string")), build_reading
    )


def _are_readings_valid(readings: Column) -> Column:
    all_valid = forall(
        readings,
        lambda reading: reading["date"].isNotNull() & reading["value"].isNotNull(),
    )
    return all_valid & (size(array_distinct(readings["date"])) == size(readings))


def _most_severe_error(readings: Column) -> Column:
    def check_rule(reason: str, is_invalid: Callable[[Column], Column]) -> Column:
        return let(
            F.filter(readings, is_invalid),
            lambda failed: when(
                size(failed) > 0,
                _error_struct(reason, failed[0]["element_no"], size(failed)),
            ),
        )

    return coalesce(
        when(readings.isNull(), _error_struct("bad_json", lit(None), lit(None))),
        check_rule("missing_field", lambda reading: ~reading["complete"]),
        check_rule("bad_date", lambda reading: reading["date"].isNull()),
        check_rule("bad_number", lambda reading: reading["value"].isNull()),
        _duplicate_date_error(readings),
    )


def _duplicate_date_error(readings: Column) -> Column:
    """Build the error for the first duplicate date, found where the dates first differ from the distinct dates."""
    distinct_dates = array_distinct(readings["date"])
    matches = zip_with(
        readings["date"],
        distinct_dates,
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    first_duplicate = get(readings, array_position(matches, False).cast("int") - 1)
    return _error_struct(
        "repeated_date",
        first_duplicate["element_no"],
        size(readings) - size(distinct_dates),
    )


def _error_struct(reason: str, position: Column, count: Column) -> Column:
    return struct(
        lit(reason).alias("reason"),
        position.cast("int").alias("position"),
        count.cast("int").alias("bad_elements"),
    )
