"""Parse weekly degree-day reports. The fixed-width layout varies, so sections are located by text markers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    date_sub,
    first,
    flatten,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from coldspot.functions.binding import let, with_column_once
from coldspot.functions.text import (
    parse_number,
    parse_report_date,
    strip,
    strip_left,
    strip_right,
)
from coldspot.operators.joins import SALT_COLUMN, lookup_join

# The report format: its three text markers, and the widths of the date, state and number fields.
DATE_MARKER = "LAST DATE"
START_MARKER = "ALABAMA"
END_MARKER = "REGION"
DATE_WIDTH = 12
STATE_WIDTH = 18
NUMBER_WIDTH = 5


def clean_lines(content: Column) -> Column:
    """Split a report into lines on any line ending, removing form feeds and trailing whitespace."""
    normalized = replace(replace(content, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    raw_lines = split(replace(normalized, lit("\f"), lit("")), "\n")
    is_unterminated = ~(
        content.endswith("\n") | content.endswith("\r") | (content == "")
    )
    lines = let(
        raw_lines,
        lambda parts: F.slice(parts, 1, size(parts) - 1 + is_unterminated.cast("int")),
    )
    return transform(lines, strip_right)


def with_sections(files: DataFrame) -> DataFrame:
    """Add each report's ``lines``, section boundaries and dates.

    ``date_line``, ``start_line`` and ``end_line`` are the markers' line numbers, ``body_lines`` is the length
    of the state section, and ``report_date`` is the date as printed. ``date`` is one day earlier, because
    report weeks end on Saturday and gas weeks end on Friday.
    """
    with_lines = with_column_once(files, "lines", clean_lines(col("content")))
    with_markers = with_lines.select(
        "*", inline(array(let(transform("lines", strip_left), _marker_line_numbers)))
    )
    body_end = coalesce("end_line", size("lines") + 1)
    date_text = substring(get("lines", col("date_line") - 1), -DATE_WIDTH, DATE_WIDTH)
    return with_markers.withColumns(
        {
            "body_lines": greatest(body_end - col("start_line"), lit(0)),
            "report_date": parse_report_date(date_text),
        }
    ).withColumn("date", date_sub("report_date", 1))


def parse_reports(
    files: DataFrame,
    weights: DataFrame,
    *extra_columns: str,
    listed: DataFrame | None = None
) -> DataFrame:
    """Return one row per report with its ``date``, weighted ``states`` and validation result.

    ``states`` lists the body lines whose state has a weight in the file's archive, so its size is bounded
    by the file. ``reason`` is null for a valid report; otherwise ``position`` and ``line`` identify the error.
    File metadata and ``extra_columns`` are passed through. If ``listed`` is given, skewed archives are detected
    from that listing, which avoids reading the files twice.
    """
    file_columns = (
        "source",
        "archive",
        "modification_time",
        "length",
        "date",
        *extra_columns,
    )
    bodies = _extract_bodies(with_sections(files), file_columns)
    lookup = _build_weight_lookup(weights)
    skew_source = files if listed is None else listed
    joined = lookup_join(
        bodies,
        lookup,
        ["archive"],
        "left",
        salt_by="path",
        counted_in=skew_source,
        keep_salt=True,
    )
    weighted = joined.withColumn(
        "counted", flatten(array_compact(transform("body", _parse_weighted_line)))
    )
    # Merge duplicates of a file into one report. If the join shuffled, they are already in the same partition.
    reports = weighted.groupBy("archive", SALT_COLUMN, "path").agg(
        first("file").alias("file"),
        flatten(
            collect_list(transform("counted", lambda line: line.dropFields("text")))
        ).alias("states"),
        F.min(array_min(transform("counted", _bad_number_error))).alias("number_fault"),
    )
    validated = reports.withColumn(
        "verdict", coalesce("file.date_fault", "number_fault")
    )
    return validated.select("path", "file.*", "states", "verdict.*").drop("date_fault")


def select_valid_reports(parsed: DataFrame) -> DataFrame:
    valid_reports = parsed.filter(col("reason").isNull())
    return valid_reports.select(
        "path", "archive", "modification_time", "date", "states"
    )


def _marker_line_numbers(trimmed: Column) -> Column:
    def find_line_by_prefix(marker: str) -> Column:
        return array_position(
            transform(trimmed, lambda line: line.startswith(marker)), True
        )

    positions = {
        "date_line": find_line_by_prefix(DATE_MARKER),
        "start_line": find_line_by_prefix(START_MARKER),
        "end_line": array_position(trimmed, END_MARKER),
    }
    return struct(
        *(
            let(position.cast("int"), _null_if_zero).alias(name)
            for name, position in positions.items()
        )
    )


def _null_if_zero(place: Column) -> Column:
    return when(place > 0, place)


def _extract_bodies(sections: DataFrame, file_columns: tuple[str, ...]) -> DataFrame:
    """Return one row per file, with ``file_columns`` in the ``file`` struct and the state section's lines in ``body``.

    To reduce shuffle size, lines are truncated after the number field. Invalid lines stay intact for error reporting.
    """

    def truncate_line(line: Column) -> Column:
        return when(_parse_line_value(line).isNull(), line).otherwise(
            substring(line, 1, STATE_WIDTH + NUMBER_WIDTH)
        )

    date_line = col("date_line")
    date_text = get("lines", date_line - 1)
    date_error = when(
        date_line.isNull(), _error_struct("no_date_line", date_line, date_text)
    ).when(col("date").isNull(), _error_struct("bad_date", date_line, date_text))
    file_struct = struct(*file_columns, date_error.alias("date_fault"))
    body = transform(
        F.slice("lines", col("start_line"), col("body_lines")), truncate_line
    )
    return sections.select(
        "path", "archive", file_struct.alias("file"), "start_line", body.alias("body")
    )


def _build_weight_lookup(weights: DataFrame) -> DataFrame:
    """Return one row per archive, with a ``roster`` map from each weighted state to its weights."""
    valid = weights.dropna(subset=["archive", "state", "region_key"]).repartition(
        "archive"
    )
    states = valid.groupBy("archive", "state").agg(
        collect_list(struct("region_key", "population")).alias("rows")
    )
    return states.groupBy("archive").agg(
        map_from_entries(collect_list(struct("state", "rows"))).alias("roster")
    )


def _parse_weighted_line(line: Column, index: Column) -> Column:
    """Parse a body line into one struct per weight of its state in ``roster``, or null if the state has none."""
    state = strip(substring(line, 1, STATE_WIDTH))

    def build_record(weight: Column) -> Column:
        return struct(
            (col("start_line") + index).alias("line_no"),
            state.alias("state"),
            weight["region_key"].alias("region_key"),
            weight["population"].alias("population"),
            _parse_line_value(line).alias("value"),
            line.alias("text"),
        )

    return transform(try_element_at("roster", state), build_record)


def _parse_line_value(line: Column) -> Column:
    return parse_number(substring(line, STATE_WIDTH + 1, NUMBER_WIDTH))


def _bad_number_error(line: Column) -> Column:
    return when(
        line["value"].isNull(),
        _error_struct("bad_number", line["line_no"], line["text"]),
    )


def _error_struct(reason: str, position: Column, line: Column) -> Column:
    return struct(
        lit(reason).alias("reason"), position.alias("position"), line.alias("line")
    )
