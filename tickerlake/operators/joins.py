"""Joins from a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.casts import timestamp_to_date
from tickerlake.functions.sql import quoted

# The range of year buckets for as-of joins. Dates outside it are clamped to the first or last bucket.
FIRST_YEAR, LAST_YEAR = 2010, 2035


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join on equal ``keys`` and ``condition`` so that Spark's skew join optimisation can split hot keys in ``df``.

    There is no broadcast hint: Spark broadcasts the lookup if it is under the size threshold, and shuffles
    otherwise. It splits a skewed partition only if both sides come directly from a shuffle, which is not the case
    for a lookup just grouped by the same keys. Also joining on the first key's hash forces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_type = dict(df.dtypes)[keys[0]]
    join_conditions = [
        f"hash({quoted(keys[0])}) = hash(try_cast({quoted(key_aliases[keys[0]])} AS {key_type}))",
        *(f"{quoted(key)} = {quoted(alias)}" for key, alias in key_aliases.items()),
        f"({condition})",
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        F.expr(" AND ".join(join_conditions)),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    moment: str,
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version valid at the ``start`` or ``end`` of the day in ``date_column``.

    ``versions_df`` has half-open timestamp ranges ``[valid_from, valid_to)`` that do not overlap within a key,
    so no row is dropped or duplicated. Versions that cover no such day boundary are filtered out before the join,
    leaving at most one version per key and day. Each row is compared only with versions in its own year bucket.

    The versions are never broadcast. Spark would estimate their size before they are exploded by year, and
    collect up to 26 times as many rows as expected.

    Keys in ``hot_keys_df``, as returned by ``partitioning.find_hot_keys``, are salted by date across several tasks.
    Spark detects skew from compressed size, so it misses hot keys whose rows compress well.
    """
    if moment not in ("start", "end"):
        raise ValueError(f"moment must be 'start' or 'end', not {moment!r}")

    def to_effective_date(bound: str) -> str:
        return (
            timestamp_to_date(bound)
            if moment == "end"
            else f"{timestamp_to_date(f'{bound} - INTERVAL 1 MICROSECOND')} + 1"
        )

    def to_year_bucket(date_expr: str) -> str:
        return f"least(greatest(year({date_expr}), {FIRST_YEAR}), {LAST_YEAR})"

    date_ranges_df = versions_df.selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        f"{to_effective_date('valid_from')} AS _from_day",
        f"{to_effective_date('valid_to')} AS _to_day",
    ).filter("_from_day < _to_day")
    range_condition = (
        f"_from_day <= {quoted(date_column)} AND {quoted(date_column)} < _to_day"
    )
    lookup_df = date_ranges_df.selectExpr(
        "*",
        f"explode(sequence({to_year_bucket('_from_day')}, {to_year_bucket('_to_day - 1')})) AS _year",
    )
    left_df = df.selectExpr("*", f"{to_year_bucket(quoted(date_column))} AS _year")
    join_keys = [*keys, "_year"]
    if hot_keys_df is not None:
        left_df, lookup_df = (
            join_lookup(side_df, F.broadcast(hot_keys_df), keys)
            for side_df in (left_df, lookup_df)
        )
        num_salts = "coalesce(_parts, 1)"
        left_df = left_df.selectExpr(
            "* EXCEPT (_parts)",
            f"pmod(hash({quoted(date_column)}), {num_salts}) AS _part",
        )
        lookup_df = lookup_df.selectExpr(
            "* EXCEPT (_parts)", f"explode(sequence(0, {num_salts} - 1)) AS _part"
        )
        join_keys.append("_part")
    joined_df = join_lookup(
        left_df, lookup_df.hint("merge"), join_keys, "left", range_condition
    )
    return joined_df.drop("_from_day", "_to_day", "_year", "_part")
