import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col

from roompulse.llm import queries, queries_sql, urls
from roompulse.llm.cascade import build_cascade
from tests.llm.tables import make_dataframe, write_table, to_sorted_tuples

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://EXAMPLE.org/es/x?y=/en/1",
        "example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://a.b.example.org/en/10#top",
        "a.b.example.org",
        "/en/10",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/\nhttp://org/", "com", "/de/\nhttp://org/", "com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (
        "http://É.com/fr/" + "a" * 100_000,
        "É.com",
        "/fr/" + "a" * 100_000,
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts_match_expected_cases_and_reference_sql(spark, sample_dir, tmp_path):
    page_urls = [case[0] for case in CASES] + pq.read_table(
        f"{sample_dir}/pages.parquet"
    )["url"].to_pylist()
    data_dir = write_table(
        tmp_path, "pages", [*enumerate(page_urls), *[(None, CASES[0][0])] * 2]
    )
    result = to_sorted_tuples(queries.url_verdicts(spark, data_dir))
    assert [row[1:] for row in result[: len(CASES)]] == [case[1:] for case in CASES]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert result == to_sorted_tuples(
            connection.sql(queries_sql.URL_VERDICTS).fetchall()
        )


def test_handles_tied_invalid_and_empty_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("TEST", "/xy", "block"),
        ("b.test", None, "allow"),
        ("b.test", "", "block"),
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("c.test", "/", "maybe"),
        ("a.test", "/", "allow"),
    ]
    pages = make_dataframe(
        spark, "pages", enumerate(["x://a.test/xy", "x://b.test", "x://c.test/", None])
    )
    result = urls.apply_url_rules(
        pages, make_dataframe(spark, "rules", rules), default="unlisted"
    )
    expected = [
        ("a.test/", "allow"),
        ("b.test", "block"),
        (None, "unlisted"),
        (None, "unlisted"),
    ]
    assert to_sorted_tuples(result, "page_id", "key", "rule", "verdict") == [
        (i, "key", *row) for i, row in enumerate(expected)
    ]
    assert (
        to_sorted_tuples(
            urls.apply_url_rules(pages, make_dataframe(spark, "rules", [])),
            "rule",
            "verdict",
        )
        == [(None, "allow")] * 4
    )


def test_filter_cascade_is_compact_and_exact_over_its_universe(spark):
    universe = spark.range(200_000).toDF("key")
    included_keys = spark.range(-5_000, 200_000, 50).toDF("key")
    cascade = build_cascade(included_keys, universe)
    assert universe.filter(
        cascade.contains(array("key"))[0] != (col("key") % 50 == 0)
    ).isEmpty()
    assert len(cascade.levels) > 3 and cascade.n_bytes < 2.5 * included_keys.count()
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(included_keys, universe, max_bytes=1_000)
