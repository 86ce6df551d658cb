"""DuckDB expressions shared by the `_sql` modules."""


def edit_distance(source: str, target: str) -> str:
    """Compute the edit distance in code points. DuckDB counts bytes, so each character is first encoded as one byte."""
    alphabet = f"list_sort(list_distinct(string_split({target}, '')))"

    def encode(expr: str) -> str:
        codes = f"[chr(1 + coalesce(list_position({alphabet}, c), 0)) FOR c IN string_split({expr}, '') IF c <> '']"
        return f"coalesce(array_to_string({codes}, ''), '')"

    return f"levenshtein({encode(source)}, {encode(target)})"


def round_half_up(expr: str) -> str:
    """Round a number half up to 2 decimal places, using its decimal representation rather than its binary value."""
    return f"coalesce(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(18, 2))::DOUBLE, {expr}::DOUBLE)"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive timestamp in UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def nan_to_null(expr: str) -> str:
    """Replace NaN with null. NaN comparisons are unreliable on Parquet files, whose statistics exclude NaN."""
    return f"if(isnan({expr}), NULL, {expr})"
