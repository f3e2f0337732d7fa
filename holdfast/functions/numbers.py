"""Number parsing and formatting. All rounding is decimal and half-to-even (banker's rounding)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import sql_name, sql_text

_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)

# Enough optional decimal places to format the smallest double without scientific notation.
_OPTIONAL_DIGITS_FORMAT = "#" * 330


def parse_number(col_name: str) -> Column:
    """Parse a string column as a double, returning null unless it is a finite decimal number.

    A plain cast would also accept "NaN", "Infinity", "12d" and hexadecimal forms.
    """
    quoted_col = sql_name(col_name)
    cast_sql = f"try_cast({quoted_col} AS double)"
    return F.expr(
        f"if({quoted_col} RLIKE {sql_text(_DECIMAL_PATTERN)} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    )


def cast_to_double(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Cast the given columns to double, replacing unparseable strings and NaN with null."""
    dtypes = dict(df.dtypes)

    def to_double(name: str) -> Column:
        if dtypes[name] == "string":
            return parse_number(name)
        return F.expr(f"nanvl(double({sql_name(name)}), NULL)")

    return df.withColumns({name: to_double(name) for name in col_names})


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_proba(proba: Column | str) -> Column:
    """Round a probability to the four decimal places that reports use for display and ranking."""
    return F.bround(proba, 4)


def format_percent(proba: Column | str) -> Column:
    """Format a probability as a percentage with one decimal place, e.g. 0.9485 as "94.8%"."""
    percent = F.bround(proba, 3).cast("decimal(9,3)") * 100
    return F.concat(percent.cast("decimal(9,1)").cast("string"), F.lit("%"))


def format_fixed_point(number: Column | str, places: int) -> Column:
    """Format a number with exactly `places` decimal places."""
    return _format_number(
        F.bround(number, places), "0." + "0" * places if places else "0"
    )


def format_plain_decimal(number: Column | str, min_places: int = 0) -> Column:
    """Format a number in its shortest form with at least `min_places` decimals, without scientific notation."""
    return _format_number(number, "0." + "0" * min_places + _OPTIONAL_DIGITS_FORMAT)


def _format_number(number: Column | str, pattern: str) -> Column:
    return F.call_function("format_number", number, F.lit(pattern))
