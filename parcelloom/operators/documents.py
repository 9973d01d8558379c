"""Operators for parsing and flattening JSON columns."""

import secrets
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.functions.measures import is_true

WELL_FORMED = "well_formed"

# Makes variant parsing keep the last value of a duplicate key, as struct parsing does.
LAST_KEY_WINS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Sentinel keys for the JSON envelope, randomised so that input documents cannot spoof them.
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def with_pushdown_barrier(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so filters do not recompute them.

    Spark inlines a projected expression into every filter it pushes down, which would parse each
    document several times. Filters on a generator's output are not pushed down.
    """
    row = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.inline(F.array(row)))


def may_contain(column: str, substring: str) -> Column:
    """Build a prefilter for documents that may contain `substring`, literally or Unicode-escaped.

    Substring search is much cheaper than parsing, so this helps when few documents match.
    """
    return F.col(column).contains(substring) | F.col(column).contains("\\u")


def build_nested_schema(paths: Iterable[str], leaf_type: str) -> str:
    """Build a DDL struct schema containing exactly the given dotted paths."""
    children: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        children.setdefault(key, []).extend([subpath] if subpath else [])
    fields = (
        f"`{key}`: {build_nested_schema(subpaths, leaf_type) if subpaths else leaf_type}"
        for key, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def parse_json(
    df: DataFrame, column: str, schema: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Parse `column` with `schema`, adding `well_formed` and `exprs`, which read the result as `body`.

    Spark's parser ignores content after the first value and returns partial results for malformed
    input. To detect this, the document is wrapped as the first field of an envelope that must parse
    to exactly its two sentinel keys: trailing content either adds keys or hides the second one.
    Schema mismatches are also reported as corrupt records even when the syntax is valid, so those
    few documents get a separate syntax check.
    """
    prefix = '{"members":{"%s":' % _OPENING
    suffix = ',"%s":null}}' % _CLOSING
    envelope = F.concat(F.lit(prefix), F.col(column), F.lit(suffix))
    parsed = F.from_json(
        envelope, f"members map<string, {schema}>, suspect string", _STRICT_JSON
    )
    members = F.col("_parsed.members")
    corrupt_record = F.col("_parsed.suspect")
    well_formed = (
        F.col("body").isNotNull()
        & is_true(F.map_keys(members) == F.lit([_OPENING, _CLOSING]))
        & (corrupt_record.isNull() | F.json_object_keys(corrupt_record).isNotNull())
    )
    documents = df.withColumn("_parsed", parsed).withColumn(
        "body", F.get(F.map_values(members), 0)
    )
    return with_pushdown_barrier(documents, {**exprs, WELL_FORMED: well_formed}).drop(
        "_parsed", "body"
    )


def flatten_json(
    df: DataFrame,
    column: str,
    fields: Mapping[str, str],
    *,
    required: Iterable[str] = (),
    convert: Mapping[str, Callable[[Column], Column]] | None = None,
    leaf_type: str = "string",
    keep_malformed: bool = False,
) -> DataFrame:
    """Add one column per entry of `fields`, which maps column names to case-sensitive dotted paths.

    Missing keys and JSON nulls both become null, unless `leaf_type` is `variant`. `convert` is
    applied before rows with a null `required` column are dropped. Documents that are not a single
    well-formed JSON object are also dropped, or flagged by `well_formed` if `keep_malformed` is set.
    """
    exprs = {name: F.col(f"body.{path}") for name, path in fields.items()}
    for name, converter in (convert or {}).items():
        if name in exprs:
            exprs[name] = converter(exprs[name])
    flattened = parse_json(
        df, column, build_nested_schema(fields.values(), leaf_type), exprs
    )
    if not keep_malformed:
        flattened = flattened.filter(WELL_FORMED).drop(WELL_FORMED)
    return flattened.dropna(subset=list(required)) if required else flattened


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(spark_type)
        )
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )


def json_members(df: DataFrame, column: str) -> DataFrame:
    """Recursively explode the JSON objects in `column` to one row per key, with `path` and `json_type`.

    Arrays are not traversed. `df` is scanned once per nesting level, so it should be materialized.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    objects = df.select(
        *passthrough_cols,
        F.lit(None).cast("string").alias("path"),
        F.parse_json(column).alias("member"),
    )
    levels = []
    while not levels or not objects.isEmpty():
        entries = F.explode(F.try_variant_get("member", "$", "map<string, variant>"))
        level = objects.select(*passthrough_cols, "path", entries).select(
            *passthrough_cols,
            F.concat_ws(".", "path", "key").alias("path"),
            F.col("value").alias("member"),
            json_type(F.col("value")).alias("json_type"),
        )
        levels.append(level.drop("member"))
        objects = level.filter(F.col("json_type") == "object")
    return reduce(DataFrame.unionByName, levels)
