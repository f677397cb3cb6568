"""Column selection, union, pivot and unpivot helpers."""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tickerlake.functions.sql import (
    LiteralValue,
    column_list,
    literal,
    alias_expressions,
    quoted,
)


def _lowercase_names(names: Collection[str]) -> set[str]:
    return {name.lower() for name in names}


def select_except(
    df: DataFrame, exclude: Collection[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude`` (case-insensitive), optionally adding a prefix or suffix to their names."""
    excluded = _lowercase_names(exclude)
    selected_columns = [name for name in df.columns if name.lower() not in excluded]
    return df.selectExpr(
        *alias_expressions(
            {f"{prefix}{name}{suffix}": quoted(name) for name in selected_columns}
        )
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are unchanged."""
    column_exprs = {
        name: f"nullif({quoted(name)}, '')" if dtype == "string" else quoted(name)
        for name, dtype in df.dtypes
    }
    return df.selectExpr(*alias_expressions(column_exprs))


def standardise_names(df: DataFrame) -> DataFrame:
    """Lower-case the column names and replace spaces and hyphens with underscores."""
    return df.toDF(*(re.sub("[ -]", "_", name.lower()) for name in df.columns))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_relations(
    relations: Mapping[str, DataFrame],
    *,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: str | None = None,
) -> DataFrame:
    """Union DataFrames with different schemas by case-insensitive column name, filling missing columns with null.

    Each column is cast to its type in ``column_types``, or else the type of its first occurrence. ``source_column``
    holds each row's key in ``relations``, and ``where`` filters every input.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    included = _lowercase_names(include)
    excluded = _lowercase_names(exclude)
    type_overrides = {
        name.lower(): dtype for name, dtype in (column_types or {}).items()
    }

    target_schema: dict[str, tuple[str, str]] = {}
    for df in relations.values():
        for name, dtype in df.dtypes:
            key = name.lower()
            if key not in excluded and (not included or key in included):
                target_schema.setdefault(key, (name, type_overrides.get(key, dtype)))
    if not target_schema:
        raise ValueError("there are no columns to stack")

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        existing_columns = _lowercase_names(df.columns)
        column_exprs = {source_column: literal(source)} if source_column else {}
        for key, (name, dtype) in target_schema.items():
            column_exprs[name] = (
                f"CAST({quoted(name) if key in existing_columns else 'NULL'} AS {dtype})"
            )
        return (df.filter(where) if where else df).selectExpr(
            *alias_expressions(column_exprs)
        )

    return union_all([align_schema(source, df) for source, df in relations.items()])


def unpivot(
    df: DataFrame,
    keep: Collection[str] = (),
    remove: Collection[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``keep`` or ``remove`` into rows in a single scan, preserving nulls."""
    id_names = _lowercase_names(keep)
    excluded = _lowercase_names(remove)
    id_columns = [quoted(name) for name in df.columns if name.lower() in id_names]
    value_columns = [
        name for name in df.columns if name.lower() not in id_names | excluded
    ]
    stack_args = ", ".join(
        f"{literal(name)}, CAST({quoted(name)} AS {cast_to})" for name in value_columns
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(value_columns)}, {stack_args}) AS ({column_list([field_name, value_name])})",
    )


def label_matches(
    df: DataFrame, conditions: Mapping[LiteralValue, str], label_column: str
) -> DataFrame:
    """Return one row per input row and matching condition, with the condition's key prepended as ``label_column``."""
    labels = ", ".join(
        f"CASE WHEN {condition} THEN {literal(key)} END"
        for key, condition in conditions.items()
    )
    matched_df = df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    return matched_df.selectExpr(
        f"explode(array({labels})) AS {quoted(label_column)}", "*"
    ).filter(f"{quoted(label_column)} IS NOT NULL")


def slugify(text: str) -> str:
    """Convert text to a column name that needs no quoting."""
    name = re.sub(r"\W", "", "_".join(re.split("[ -]+", text.lower())), flags=re.ASCII)
    return f"_{name}" if name[:1].isdigit() else name


def pivot_aggregates(
    column: str,
    values: Sequence[LiteralValue],
    *,
    aggregate: str = "sum",
    comparison: str = "=",
    then: str = "1",
    otherwise: str = "0",
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
) -> dict[str, str]:
    """Build one conditional aggregate per pivot value for ``summarise``, so several pivots can share one aggregation.

    Unlike ``DataFrame.pivot``, non-matching rows are still aggregated, using ``otherwise`` as their value.
    """
    return {
        slugify(f"{prefix}{value}{suffix}"): (
            f"{aggregate}({'DISTINCT ' if distinct else ''}"
            f"if({quoted(column)} {comparison} {literal(value)}, {then}, {otherwise}))"
        )
        for value in values
    }
