"""Slowly changing dimension (SCD) Type 2 history: one row per period in which a key's tracked columns are unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerlake.functions.casts import day_number
from tickerlake.functions.keys import fingerprint
from tickerlake.functions.sql import column_list, quoted
from tickerlake.operators.dedupe import first_per_key
from tickerlake.operators.joins import join_lookup


def merge_scd2_history(
    history_df: DataFrame | None,
    source_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    observed_at: str,
    tie_break: str,
) -> DataFrame:
    """Merge any number of loads into an SCD Type 2 history at once; pass ``None`` for the initial load.

    The history has the columns of ``source_df`` plus ``valid_from``, ``valid_to`` (null for the current version)
    and ``is_first_version``. A version keeps the values of its first row. Keys missing from the source remain
    current. Rows with the same key and timestamp are deduplicated to the first by ``tie_break``. Rows at or before
    the current version's ``valid_from`` are ignored, so the merge is idempotent.
    """
    candidates_df = source_df.selectExpr(
        "*", f"{quoted(observed_at)} AS valid_from", "true AS is_first_version"
    )
    if history_df is None:
        return _drop_unchanged_rows(candidates_df, keys, tracked, tie_break)

    current_df = history_df.filter("valid_to IS NULL").drop("valid_to")
    current_starts_df = current_df.selectExpr(
        *map(quoted, keys), "valid_from AS _opened"
    )
    updates_df = join_lookup(
        candidates_df, current_starts_df, keys, "left_anti", "valid_from <= _opened"
    )
    merged_df = _drop_unchanged_rows(
        current_df.unionByName(updates_df), keys, tracked, tie_break
    )
    return history_df.filter("valid_to IS NOT NULL").unionByName(merged_df)


def _drop_unchanged_rows(
    candidates_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    tie_break: str,
) -> DataFrame:
    """Keep rows whose tracked columns differ from the previous row's, without a window over all rows of a key.

    Duplicates are dropped before the first shuffle, then changes are detected within each day. Only a day's first
    and last versions depend on other days, so only those two enter the per-key window.
    """
    key_columns = column_list(keys)
    day_expr = day_number("valid_from")
    df = candidates_df.selectExpr("*", f"{fingerprint(tracked)} AS _state")
    df = first_per_key(df, [*keys, "valid_from"], tie_break)

    daily_window = f"(PARTITION BY {key_columns}, _day ORDER BY valid_from)"
    daily_changes_df = (
        df.selectExpr("*", f"{day_expr} AS _day")
        .selectExpr("*", f"lag(_state) OVER {daily_window} AS _before")
        .filter("_state IS DISTINCT FROM _before")
        .selectExpr(
            "*",
            "_before IS NULL AS _opens_day",
            f"lead(valid_from) OVER {daily_window} AS _next_in_day",
        )
        .selectExpr("*", "if(_opens_day OR _next_in_day IS NULL, 0, _day) AS _scope")
    )

    # Scope 0 holds the first and last version of every day. If a day's first row is unchanged from the previous
    # day, it is dropped and the previous version stays valid until the next change.
    cross_day_window = f"(PARTITION BY {key_columns}, _scope ORDER BY valid_from)"
    next_change = f"lead(if(_continues, _next_in_day, valid_from)) IGNORE NULLS OVER {cross_day_window}"
    return (
        daily_changes_df.selectExpr(
            "*", f"lag(_state) OVER {cross_day_window} AS _earlier"
        )
        .selectExpr("*", "_opens_day AND _state <=> _earlier AS _continues")
        .selectExpr("*", f"coalesce(_next_in_day, {next_change}) AS valid_to")
        .filter("NOT _continues")
        .selectExpr(
            *(
                quoted(name)
                for name in candidates_df.columns
                if name != "is_first_version"
            ),
            "valid_to",
            "is_first_version AND _opens_day AND _earlier IS NULL AS is_first_version",
        )
    )
