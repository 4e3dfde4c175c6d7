import random
import re
import shutil
from collections import Counter, defaultdict

import pytest

from aftertaste.llm import queries
from aftertaste.llm.url_filter import UrlRule, classify_urls
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, bad boolean", rows)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/X?u=://b/#c",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("://badexample.com/de/\n1", "badexample.com", "/de/\n1", None, "allow"),
        ("x://É.example.com/de/#", "É.example.com", "/de/", "example.com/de/", "block"),
        ("x://org/fr/" + "a/" * 5000, "org", "/fr/" + "a/" * 5000, "org/fr/", "allow"),
    ] * 2
    classified_df = classify_urls(
        pages(spark, [(None, url) for url, *_ in cases]), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


@pytest.mark.parametrize("joins", ["spark", "tiny_broadcasts"])
def test_blocks_bad_template_and_merges_similar_branches(spark, request, joins):
    request.getfixturevalue(joins)
    rows = [(f"http://shop.test/tag/{i}", i % 20 > 0) for i in range(40)]
    rows += [
        (f"http://shop.test/guide/{'abcdefgh'[i % 8]}{'uvwxyz'[i // 8]}", i == 0)
        for i in range(40)
    ]
    rows += [
        (f"http://wiki.test/{language}/{i}.html", i < 2)
        for language in ("en", "fr", "de")
        for i in range(20)
    ]
    unlabelled = [
        "shop.test/tag/777",
        "shop.test/guide/new",
        "wiki.test/es/5.html",
        "new.test/tag/1",
    ]
    rows = [(None, *row) for row in [*rows, ("http://new.test/tag/2", True)]]
    classified_df = classify_urls(
        pages(spark, rows + [(i, f"http://{url}") for i, url in enumerate(unlabelled)])
    )
    actual = sorted(
        collect_rows(
            classified_df.dropna(subset="page_id").select(
                "page_id", "template", "verdict", "purity"
            )
        )
    )
    expected = [
        ("/tag/{n}", "block"),
        ("/guide/*", "allow"),
        ("/*/{n}.html", "allow"),
        ("/*/*", "allow"),
    ]
    assert [row[1:3] for row in actual] == expected
    host_rate = (39 + 5 * 46 / 141) / (80 + 5)
    assert actual[0][3] == pytest.approx((38 + 5 * host_rate) / (40 + 5))


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(classify_urls(pages(spark, [])))


def test_every_sample_page_gets_one_verdict(spark, small_dir):
    verdicts = collect_rows(
        queries.url_verdicts(spark, small_dir).select("page_id", "verdict")
    )
    assert (
        len(verdicts)
        == len(dict(verdicts))
        == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    )
    assert set(dict(verdicts).values()) == {"allow", "block"}


def test_rule_order_breaks_ties_between_equal_length_rules(spark):
    page_df = pages(spark, [(1, "http://a.org/bc")])
    rules = [UrlRule("block", "org", "/bc"), UrlRule("allow", "a.org", "/")]
    for ordered_rules, expected in (
        (rules, ("org/bc", "block")),
        (rules[::-1], ("a.org/", "allow")),
    ):
        assert collect_rows(
            classify_urls(page_df, ordered_rules).select("rule", "verdict")
        ) == [expected]


def reference_templates(
    host_paths: list[tuple[str, str]], labels: list[bool | None]
) -> list[tuple[str, float]]:
    """Return the template and its purity for each (host, path) pair, representing tree nodes as segment tuples."""
    normalized_paths = [
        re.sub(
            "[0-9]+", "{n}", re.sub(r"/[0-9a-fA-F-]{16,}(?=[/.]|\Z)", "/{hex}", path)
        )
        for _, path in host_paths
    ]
    url_segments = [
        [(host, *segment) for segment in enumerate(path.split("/"))]
        for (host, _), path in zip(host_paths, normalized_paths)
    ]
    support = Counter(segment for segments in url_segments for segment in segments)
    subtree_labels = defaultdict(list)
    children = defaultdict(set)
    leaves = [
        (
            segments[0][0],
            *(
                segment[2] if support[segment] >= 5 or not segment[2] else "*"
                for segment in segments
            ),
        )
        for segments in url_segments
    ]
    for leaf, bad in zip(leaves, labels):
        for depth in range(2, len(leaf) + 1):
            children[leaf[: depth - 1]].add(leaf[:depth])
            subtree_labels[leaf[:depth]] += [] if bad is None else [bad]

    def is_similar_to_siblings(node: tuple) -> bool:
        node_labels = subtree_labels[node]
        sibling_labels = [
            bad
            for sibling in children[node[:-1]] - {node}
            for bad in subtree_labels[sibling]
        ]
        if not (node_labels and sibling_labels):
            return True
        pooled_rate = sum(node_labels + sibling_labels) / len(
            node_labels + sibling_labels
        )
        rate_diff = sum(node_labels) / len(node_labels) - sum(sibling_labels) / len(
            sibling_labels
        )
        return rate_diff**2 <= 2.58**2 * pooled_rate * (1 - pooled_rate) * (
            1 / len(node_labels) + 1 / len(sibling_labels)
        )

    def get_template_segment(node: tuple) -> str:
        return (
            "*"
            if is_similar_to_siblings(node)
            and sum(map(is_similar_to_siblings, children[node[:-1]])) > 1
            else node[-1]
        )

    keys = [
        (
            leaf[0],
            "/".join(
                get_template_segment(leaf[:depth]) for depth in range(2, len(leaf) + 1)
            ),
        )
        for leaf in leaves
    ]

    def compute_purity(key: tuple) -> float:
        key_labels = [
            bad
            for other_key, bad in zip(keys, labels)
            if bad is not None and other_key[: len(key)] == key
        ]
        return (
            (sum(key_labels) + 5 * compute_purity(key[:-1])) / (len(key_labels) + 5)
            if key
            else sum(key_labels) / len(key_labels)
        )

    return [(key[1], compute_purity(key)) for key in keys]


def test_sample_with_edge_cases_and_synthetic_urls_matches_reference(
    spark, odd_dir, tmp_path
):
    is_bad = {
        row["doc_id"]: row["quality"] == 0 or row["toxic"] == 1
        for row in read_rows(odd_dir, "labels")[:-4]
    }
    rng = random.Random(1)
    urls = [row["url"] for row in read_rows(odd_dir, "pages")]
    for doc_id in [*is_bad] * 3:
        section = (
            "casino"
            if is_bad[doc_id]
            else rng.choice(["news", "sport", f"{rng.getrandbits(80):020x}"])
        )
        urls.append(
            f"http://shop.example/{section}/{rng.choice(['a', 'b', chr(rng.randrange(200, 900))])}/{doc_id}"
        )
    parsed = [
        re.search("://([^/?#]*)([^?#]*)|\\Z", url or "").groups("") for url in urls
    ]
    host_paths = [(host.encode().lower().decode(), path) for host, path in parsed]
    id_matches = [
        re.match(r"[^?#]*/([0-9]+)(\.[a-z]+|/)?([?#]|$)", url or "") for url in urls
    ]
    templates = reference_templates(
        host_paths, [match and is_bad.get(int(match[1])) for match in id_matches]
    )
    expected = []
    for page_id, ((host, path), (template, purity)) in enumerate(
        zip(host_paths, templates)
    ):
        matching_rules = (
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        )
        default = None, "block" if purity >= 0.6 else "allow"
        outcome = max(
            ((r.host + r.path, r.verdict) for r in matching_rules),
            key=lambda candidate: len(candidate[0]),
            default=default,
        )
        expected.append((page_id, host, path, *outcome, template, purity))
    assert {(None, "block"), (None, "allow"), ("net/", "block")} <= {
        row[3:5] for row in expected
    }
    create_df(spark, "page_id long, url string", enumerate(urls)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    shutil.copy(f"{odd_dir}/labels.parquet", tmp_path)
    assert_same_rows(queries.url_verdicts(spark, str(tmp_path)), expected)
