"""Safe casts that return null for invalid values instead of failing the job."""

# Accepted numeric string format. Spark's built-in cast also accepts "1d", "0x1p3" and "inf".
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
PLAIN_INTEGER_PATTERN = r"^-?\d{1,18}\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def clean_text(value: str, length: int | None = None) -> str:
    """Trim leading and trailing spaces, then truncate to ``length`` characters if given."""
    return (
        f"trim({value})" if length is None else f"substring(trim({value}), 1, {length})"
    )


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END"


def to_fixed_point(value: str, precision: int = 18, scale: int = 4) -> str:
    """Cast a double to a decimal, rounding its shortest decimal form half away from zero; null on overflow.

    Spark's cast converts the double to a string first, which would dominate the cost of a price scan. Only values
    near a rounding tie or too large for double arithmetic use that slow path; the rest round as scaled integers.
    """
    decimal_type = f"DECIMAL({precision}, {scale})"
    scaled = f"({value}) * 1e{scale}"
    digits = min(precision, 13)
    return f"""CASE
        WHEN abs({scaled}) < 1e{digits - 1} AND abs({scaled} - rint({scaled})) < 0.499D
        THEN CAST(CAST(CAST(rint({scaled}) AS BIGINT) AS DECIMAL({digits}, 0)) * 1e-{scale}BD AS {decimal_type})
        ELSE try_cast({value} AS {decimal_type}) END"""


def parse_double(text: str) -> str:
    """Parse a numeric string as a finite double."""
    return f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def parse_bigint(text: str) -> str:
    """Parse a numeric string (exponent allowed) as a bigint, rounding half to even; null on overflow."""
    return f"""CASE
        WHEN {text} RLIKE r'{PLAIN_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT)
        WHEN NOT {text} RLIKE r'{NUMBER_PATTERN}' THEN NULL
        WHEN abs(try_cast({text} AS DOUBLE)) < 0.25D THEN 0
        WHEN abs(try_cast({text} AS DOUBLE)) < 1e19
        THEN try_cast(bround(try_cast({text} AS DECIMAL(38, 19))) AS BIGINT) END"""


def parse_iso_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd string, returning null if it is not a valid date."""
    return f"CASE WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def timestamp_to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def day_number(day: str) -> str:
    """Convert a date to a yyyyMMdd integer."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def month_number(day: str) -> str:
    """Convert a date or timestamp to a yyyyMM integer."""
    return f"(year({day}) * 100 + month({day}))"
