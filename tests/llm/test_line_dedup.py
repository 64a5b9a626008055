import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseload.llm.line_dedup import drop_boilerplate_lines
from caseload.llm.web_pages import extract_host, extract_visible_text
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df

PAGE_SCHEMA = "page_id long, host string, text string"


def reference_line_dedup(pages, ratio, min_pages):
    def normalize(line):
        return line.strip(" \t\r\x0b\x0c\xa0")

    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in set(map(normalize, (text or "").split("\n")))
    )
    for page_id, host, text in pages:
        lines = [] if text is None else text.split("\n")
        page_counts = [
            pages_per_line[host, normalize(line)] if normalize(line) else 0
            for line in lines
        ]
        retained = [
            line
            for line, n in zip(lines, page_counts)
            if n < min_pages or n / pages_per_host[host] <= ratio
        ]
        yield page_id, host, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_line_dedup_matches_reference(spark, setting, broadcast_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    lines = ["", " ", "menu", " menu\r", *(f"line {n}" for n in range(40))]
    hosts = ["hot"] * 6 + ["warm", "warm", None, ""]
    texts = [
        "\n".join(rng.choices(lines, range(44, 0, -1), k=6)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    pages = [(n, rng.choice(hosts), text) for n, text in enumerate(texts)]
    pages += [pages[0], (None, "lonely", "menu\nmenu\nmenu")]
    result = drop_boilerplate_lines(
        make_df(spark, pages, PAGE_SCHEMA), ratio=0.15, broadcast_bytes=broadcast_bytes
    ).collect()
    assert Counter(map(tuple, result)) == Counter(reference_line_dedup(pages, 0.15, 3))
    assert (
        0
        < sum(row.n_lines_removed for row in result)
        < sum(row.n_lines for row in result)
    )


def test_ratio_threshold_is_per_host_and_exclusive(spark):
    small_site = [
        (n, "small", f"a{n}\nshare this" if n < 3 else f"a{n}") for n in range(5)
    ]
    large_site = [
        (n, "large", f"b{n}\nshare this" if n < 3 else f"b{n}") for n in range(6)
    ]
    result = drop_boilerplate_lines(
        make_df(spark, small_site + large_site, PAGE_SCHEMA), ratio=0.5
    )
    assert {row.text for row in result.filter("page_id = 0").collect()} == {
        "a0",
        "b0\nshare this",
    }


@pytest.mark.parametrize(
    ("copies_count_once", "left"), [(False, ""), (True, "story\nends")]
)
def test_duplicate_pages_optionally_count_once(spark, copies_count_once, left):
    pages = [
        (n, "site", f"menu\nnote {n}" if n < 5 else "menu\nstory\nends")
        for n in range(20)
    ]
    result = drop_boilerplate_lines(
        make_df(spark, pages, PAGE_SCHEMA), copies_count_once=copies_count_once
    )
    texts = [row.text for row in result.orderBy("page_id").collect()]
    assert texts == [f"note {n}" for n in range(5)] + [left] * 15


def test_handles_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"entry {n}" for n in range(50_000))
    pages_df = make_df(
        spark, [(n, "site", f"{boilerplate}\nnote {n}") for n in range(3)], PAGE_SCHEMA
    )
    cleaned = (
        drop_boilerplate_lines(pages_df).select("text", "n_lines_removed").collect()
    )
    assert sorted(cleaned) == [(f"note {n}", 50_000) for n in range(3)]


def test_preserves_extra_columns_with_conflicting_names(spark):
    schema = f"{PAGE_SCHEMA}, site int, page int, boilerplate int, kept int, `a.b` int, n_lines string"
    result = drop_boilerplate_lines(
        make_df(spark, [(1, "h", "x", 2, 3, 4, 5, 6, "old")], schema)
    )
    assert [tuple(row) for row in result.collect()] == [
        (1, "h", "x", 2, 3, 4, 5, 6, 1, 0)
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>One <b>bold</b> word</p>\n <p>Two<br>Three", "One bold word\nTwo\nThree"),
        (
            '<!DOCTYPE x><script>t="</p>"</script><!-- <p>no</p> --><STYLE>p{}</STYLE>a',
            "a",
        ),
        (
            "<pre>1 < 2 &amp;lt; &quot;3&quot;</pre><picture>x<script>cut",
            '1 < 2 &lt; "3"\nx',
        ),
        (None, None),
    ],
)
def test_extracts_visible_text(spark, html, text):
    assert (
        make_df(spark, [(1, html)])
        .select(extract_visible_text(F.col("text")))
        .first()[0]
        == text
    )


def test_extracts_host_from_url(spark):
    urls = [
        "https://me@WWW.Example.org:8080/a?b",
        "//example.org#top",
        "/relative",
        "",
        None,
    ]
    hosts = (
        make_df(spark, enumerate(urls)).select(extract_host(F.col("text"))).collect()
    )
    assert [row[0] for row in hosts] == [
        "www.example.org",
        "example.org",
        None,
        None,
        None,
    ]
