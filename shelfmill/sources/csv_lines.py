"""Strict parsing of CSV files with one record per line, retaining each malformed line and its rejection reason.

Spark's CSV reader silently repairs malformed quotes and doesn't report line numbers. Data producers need to know
which lines to fix, so this module validates and splits lines using built-in expressions.

A lines DataFrame has row_no (order across all files), file_name, line_no (1 is the header) and raw_line (bytes).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from shelfmill.functions.logic import first_matching_label, holds
from shelfmill.functions.text import is_full_match
from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import SortedRows, sum_before
from shelfmill.operators.reshaping import with_column_computed_once
from shelfmill.runtime import materialize

LATIN_1, UTF_8 = "ISO-8859-1", "UTF-8"
HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"

IDENTIFIER_PATTERN = r"[0-9]{1,18}"
INTEGER = r"-?[0-9]{1,18}"
NUMBER_PATTERN = r"-?[0-9]+(?:[.][0-9]+)?"
# A field is fully quoted with inner quotes doubled, or has no quotes. Possessive to avoid backtracking on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Matches the next field and its trailing comma in a well-formed line, capturing the content without enclosing quotes.
_FIELD_CONTENT_PATTERN = r'\G"?((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema of a CSV file. `shapes` maps each typed field to a regex that it must fully match."""

    schema: StructType
    shapes: Mapping[str, str]
    required: Sequence[str] = ()
    encoding: str = LATIN_1

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return each line with its status, plus typed fields if accepted or line_text and the first error if rejected.

        The reason is 'encoding' for invalid bytes in a UTF-8 file, 'shape' for malformed quoting or a wrong field
        count, and otherwise the name of the invalid field. Empty fields become null, and whitespace is not trimmed.
        """
        raw_fields = {
            name: F.get("fields", index) for index, name in enumerate(self.schema.names)
        }
        errors = (
            {"encoding": ~F.is_valid_utf8(F.col("raw_line").cast("string"))}
            if self._is_utf8()
            else {}
        )
        errors["shape"] = ~self._has_shape()
        for name, pattern in self.shapes.items():
            errors[name] = ~is_full_match(
                raw_fields[name], pattern if name in self.required else f"{pattern}|"
            )
        reason = F.when(F.col("line_no") != 1, first_matching_label(errors))
        validated = with_column_computed_once(self._split(lines), "reason", reason)

        is_rejected = F.isnotnull("reason")
        is_accepted = (F.col("line_no") != 1) & ~is_rejected
        status = (
            F.when(is_accepted, ACCEPTED).when(is_rejected, REJECTED).otherwise(HEADER)
        )
        values = (
            F.when(
                is_accepted & (text != ""),
                _unescape_quotes(text).try_cast(field.dataType),
            ).alias(field.name)
            for field, text in zip(self.schema, raw_fields.values())
        )
        line_text = F.when(is_rejected, F.col("line_text")).alias("line_text")
        return validated.select(
            "row_no",
            "file_name",
            "line_no",
            status.alias("status"),
            "reason",
            line_text,
            *values,
        )

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Return row_no and the typed fields of each accepted line."""
        return parsed.filter(F.col("status") == ACCEPTED).select(
            "row_no", *self.schema.names
        )

    def rejected(self, parsed: DataFrame) -> DataFrame:
        """Return the location, text and rejection reason of each rejected line."""
        return parsed.filter(F.col("status") == REJECTED).select(
            "row_no", "file_name", "line_no", "line_text", "reason"
        )

    def infer_types(self, lines: DataFrame) -> DataFrame:
        """Infer each file's schema, returning file_name, field_no, column_name, n_values and inferred_type.

        The type is the narrowest of bigint, double and string that fits every non-empty value. Lines with malformed
        quoting or a wrong field count are ignored, and files without data yield no rows.
        """
        records = self._split(lines).filter(self._has_shape())
        cells = records.select(
            "file_name", "line_no", F.posexplode("fields").alias("place", "text")
        )
        is_header = F.col("line_no") == 1
        text = F.col("text")
        is_value = ~is_header & (text != "")
        # Put header names in the grouping key so that the large aggregation uses only fixed-width buffers.
        partial_aggs = cells.groupBy(
            "file_name", "place", F.when(is_header & (text != ""), text).alias("name")
        ).agg(
            F.bool_or(~is_header).alias("has_data"),
            F.count_if(is_value).alias("n_values"),
            F.bool_and(~is_value | is_full_match(text, INTEGER)).alias("all_integers"),
            F.bool_and(~is_value | is_full_match(text, NUMBER_PATTERN)).alias(
                "all_numbers"
            ),
        )
        inferred_type = (
            F.when(F.sum("n_values") == 0, "string")
            .when(F.bool_and("all_integers"), "bigint")
            .when(F.bool_and("all_numbers"), "double")
            .otherwise("string")
        )
        fields = partial_aggs.groupBy(
            "file_name", (F.col("place") + 1).alias("field_no")
        ).agg(
            _unescape_quotes(F.max("name")).alias("column_name"),
            F.sum("n_values").alias("n_values"),
            inferred_type.alias("inferred_type"),
            F.bool_or("has_data").alias("has_data"),
        )
        return fields.filter("has_data").drop("has_data")

    def _split(self, lines: DataFrame) -> DataFrame:
        valid_utf8 = F.make_valid_utf8(F.col("raw_line").cast("string"))
        decoded = lines.withColumn(
            "line_text",
            valid_utf8 if self._is_utf8() else F.decode("raw_line", self.encoding),
        )
        return with_column_computed_once(
            decoded, "fields", _split_record(F.col("line_text"))
        )

    def _is_utf8(self) -> bool:
        return self.encoding.upper() == UTF_8

    def _has_shape(self) -> Column:
        return holds(F.array_size("fields") == len(self.schema))


def _split_record(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes; return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    is_well_formed = is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, plain or compressed, into a lines DataFrame numbered in file name order."""
    return number_lines(scan_lines(spark.read, path))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read undecoded lines in batch or streaming mode, with their source file and input split offset."""
    line = F.col("value").cast("binary")
    n_bytes = F.length(line) - holds(F.endswith(line, F.lit(b"\r"))).cast("int")
    return reader.text(str(path), lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.substring(line, 1, n_bytes).alias("raw_line"),
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign row_no and line_no to the output of `scan_lines`, producing a lines DataFrame.

    Large files are read in multiple input splits. Lines are numbered within each split and then offset by the
    line counts of the preceding splits, so no single task has to process a whole file.
    """
    split_key = ["file_path", "file_block_start"]
    lines = materialize(raw_lines.withColumn("id", F.monotonically_increasing_id()))
    split_sizes = lines.groupBy(split_key).agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_lines")
    )
    offsets = (
        SortedRows.of(split_sizes, split_key)
        .with_running([], before_in_all=sum_before("n_lines"))
        .with_running(["file_path"], before_in_file=sum_before("n_lines"))
    )
    position_in_split = F.col("id") - F.col("first_id") + 1
    row_no = F.col("before_in_all") + position_in_split
    line_no = F.col("before_in_file") + position_in_split
    lines_with_offsets = Lookup.of(offsets.rows).join(lines, split_key, "inner")
    return lines_with_offsets.select(
        row_no.alias("row_no"), "file_name", line_no.alias("line_no"), "raw_line"
    )
