"""Allow or block URLs using host and path rules, without joining pages to rules.

Each URL is expanded into candidate rule keys. A ``BloomCascade`` built over all candidate keys in the corpus tests
which of them exist, so pages are evaluated without being shuffled and very common hosts cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from roompulse.llm.cascade import MAX_CASCADE_BYTES, build_cascade
from roompulse.llm.frames import output_columns, temp_column_name
from roompulse.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain by
    path prefix. The longest rule takes precedence, then the longer host, then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path.
    Rules without a host or a known verdict are ignored, and a null rule path matches every path. All rows are
    returned, including duplicates. Existing columns with the output names are overwritten.
    """
    rule = _rule_struct(lower_ascii("host"), coalesce("path", lit("")), col("verdict"))
    rule_keys = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(rule.alias("key"))
    url = coalesce("url", lit(""))
    keys_col = temp_column_name("keys")
    best_col = temp_column_name("winner")
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path}).withColumn(
        keys_col, _candidate_rules(rule_keys)
    )

    cascade = build_cascade(
        rule_keys, parsed.select(explode_outer(keys_col).alias("key")), max_bytes
    )
    matches = zip_with(
        keys_col,
        cascade.contains(col(keys_col)),
        lambda key, exists: when(exists, _rule_priority(key)),
    )
    return (
        parsed.withColumn(best_col, array_max(matches))
        .withColumns(
            {
                "rule": col(best_col)["rule"],
                "verdict": coalesce(col(best_col)["verdict"], lit(default)),
            }
        )
        .select(output_columns(pages, "host", "path", "rule", "verdict"))
    )


def _rule_struct(host: Column, path: Column, verdict: Column) -> Column:
    return struct(host.alias("host"), path.alias("path"), verdict.alias("verdict"))


def _rule_priority(rule: Column) -> Column:
    name = concat(rule["host"], rule["path"])
    return struct(
        length(name),
        length(rule["host"]),
        rule["verdict"].alias("verdict"),
        name.alias("rule"),
    )


def _candidate_rules(rule_keys: DataFrame) -> Column:
    """Build the candidate rules for a row's ``host`` and ``path``, one per distinct shape in ``rule_keys``.

    A shape is a host label count, a path length and a verdict, so even large rule lists have few of them.
    """
    n_labels = size(split("key.host", r"\."))
    shape = struct(
        n_labels.alias("n_labels"), length("key.path").alias("n_chars"), "key.verdict"
    )
    shapes_json = rule_keys.agg(to_json(collect_set(shape))).first()[0]
    return transform(
        from_json(
            lit(shapes_json),
            "array<struct<n_labels: int, n_chars: int, verdict: string>>",
        ),
        lambda rule_shape: _rule_struct(
            call_function(
                "substring_index", col("host"), lit("."), -rule_shape["n_labels"]
            ),
            left("path", rule_shape["n_chars"]),
            rule_shape["verdict"],
        ),
    )
