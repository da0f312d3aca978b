from itertools import combinations
from random import Random

import pytest

from pulselake.llm.queries import URL_RULES, url_verdicts
from pulselake.llm.url_rules import (
    classify_urls,
    create_rules_df,
    mine_rules,
    tokenize_url,
)
from tests.llm.support import (
    sort_rows,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_URLS_DDL = "url string, is_bad boolean"


@pytest.fixture(scope="module")
def labelled(spark):
    """Synthetic URLs, labelled bad if the host is `casino` or the path has both `free` and `prize` (3% label noise)."""
    rng = Random(1)
    rows = [(None, True), ("", True), ("http://casino.test.net/", None)]
    for _ in range(1500):
        host = rng.choice(["casino", "news", "shop", "wiki", "blog"])
        path = rng.sample(["free", "prize", "sport", "maps", "art", "food"], 2)
        is_bad = host == "casino" or set(path) == {"free", "prize"}
        rows.append(
            (
                f"http://{host}.test.net/{'/'.join(path)}",
                is_bad != (rng.random() < 0.03),
            )
        )
    return table(spark, LABELLED_URLS_DDL, rows)


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_rules(with_conflicting_columns(labelled))


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    labelled, mined
):
    examples = (
        labelled.filter("is_bad IS NOT NULL")
        .select(tokenize_url("url"), "is_bad")
        .collect()
    )
    labels_by_itemset = {}
    for tokens, is_bad in examples:
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(sorted(tokens), size):
                labels_by_itemset.setdefault(itemset, []).append(is_bad)
    confident_rules = {
        rule: labels
        for rule, labels in labels_by_itemset.items()
        if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.8
    }
    minimal_rules = [
        rule
        for rule in confident_rules
        if not any(set(other) < set(rule) for other in confident_rules)
    ]
    assert sorted(minimal_rules) == [("host:casino",), ("path:free", "path:prize")]
    expected = [
        (
            list(rule),
            sum(confident_rules[rule]),
            sum(confident_rules[rule]) / len(confident_rules[rule]),
        )
        for rule in minimal_rules
    ]
    assert collect_sorted_tuples(mined, "rule", "support", "confidence") == sort_rows(
        expected
    )


def test_uses_longest_matching_explicit_rule_and_falls_back_to_mined_rules(
    spark, mined, either_plan
):
    long_path = "/" + random_text(1, 20_000).replace(" ", "/")
    expected = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("x://a.com/de/://b.org/", "a.com", "/de/://b.org/", "com/de/", "block"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://casino.com/it/", "casino.com", "/it/", None, "block"),
        ("http://casino.com/it/", "casino.com", "/it/", None, "block"),
        ("http://new.net/prize-for-free", "new.net", "/prize-for-free", None, "block"),
        ("http://new.net/free/casino", "new.net", "/free/casino", None, "allow"),
        (
            f"http://new.net/free{long_path}/prize",
            "new.net",
            f"/free{long_path}/prize",
            None,
            "block",
        ),
        ("casino.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_conflicting_columns(
        table(spark, "url string", [row[:1] for row in expected])
    )
    classified_df = classify_urls(urls_df, create_rules_df(spark, URL_RULES), mined)
    assert collect_sorted_tuples(
        classified_df.filter("key = 'own key'"),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == sort_rows(expected)
    assert "Python" not in get_executed_plan(classified_df)


def test_block_takes_precedence_when_explicit_rules_tie(spark, mined):
    rules_df = create_rules_df(
        spark,
        [("allow", "a.org", "/x"), ("block", "A.org", "/x"), (None, "a.org", "/x/y")],
    )
    assert (
        classify_urls(
            table(spark, "url string", [("http://a.org/x/y",)]), rules_df, mined
        )
        .first()
        .verdict
        == "block"
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "http://spam.net/" + "/".join(f"part{n}" for n in range(60))
    rules_df = mine_rules(
        table(
            spark,
            LABELLED_URLS_DDL,
            [(url, True)] * 50 + [("http://ham.net/", False)] * 50,
        ),
        basket_tokens=6,
    )
    tokens = ["host:spam", *(f"path:part{n}" for n in range(60))]
    assert collect_sorted_tuples(rules_df, "rule") == sort_rows(
        ([token],) for token in tokens
    )


def test_mines_rules_from_individually_low_confidence_tokens_in_long_urls(spark):
    # Synthetic URLs. Each of the 40 template tokens has higher confidence on its own than `free` or `prize`.
    template = "/".join(f"part{n}" for n in range(40))
    rows = [
        (f"http://a.net/{template}/free/prize", True),
        (f"http://a.net/{template}", False),
    ] * 20
    rows += [("http://a.net/free", False), ("http://a.net/prize", False)] * 60
    rules_df = mine_rules(table(spark, LABELLED_URLS_DDL, rows))
    pairs = [
        ("free", "prize"),
        *((word, f"part{n}") for word in ("free", "prize") for n in range(40)),
    ]
    expected = sort_rows(
        (sorted(f"path:{word}" for word in pair), 20, 1.0) for pair in pairs
    )
    assert collect_sorted_tuples(rules_df, "rule", "support", "confidence") == expected
    unseen_df = table(spark, "url string", [("http://new.net/free/prize",)])
    assert (
        classify_urls(unseen_df, create_rules_df(spark, []), rules_df).first().verdict
        == "block"
    )


@pytest.mark.parametrize("basket_tokens", [12, 20])
def test_mined_rules_for_long_urls_match_brute_force(spark, basket_tokens):
    # Synthetic keyword-stuffed URLs. `twin` appears if and only if `w0` does.
    rng = Random(3)
    keywords = [f"w{n}" for n in range(14)]
    examples = []
    for _ in range(150):
        tokens = set(rng.sample(keywords, rng.choice([4, 7, 9, 13])))
        is_bad = (
            {"w0", "w1", "w2"} <= tokens and "w3" not in tokens or rng.random() < 0.5
        )
        examples.append((tokens | {"twin"} if "w0" in tokens else tokens, is_bad))
    minimal_rules = []
    for rule in (
        set(words)
        for size in range(1, 16)
        for words in combinations([*keywords, "twin"], size)
    ):
        labels = [is_bad for tokens, is_bad in examples if rule <= tokens]
        if (
            sum(labels) >= 10
            and sum(labels) / len(labels) >= 0.6
            and not any(other < rule for other, *_ in minimal_rules)
        ):
            minimal_rules.append((rule, sum(labels), sum(labels) / len(labels)))
    assert {2, 3, 4} <= {len(rule) for rule, *_ in minimal_rules}
    rows = [
        (f"http://a.net/{'/'.join(sorted(tokens))}", is_bad)
        for tokens, is_bad in examples
    ]
    rules_df = mine_rules(
        table(spark, LABELLED_URLS_DDL, rows),
        min_confidence=0.6,
        basket_tokens=basket_tokens,
    )
    expected = sort_rows(
        (sorted(f"path:{word}" for word in rule), *metrics)
        for rule, *metrics in minimal_rules
    )
    assert collect_sorted_tuples(rules_df, "rule", "support", "confidence") == expected


def test_near_duplicate_long_urls_avoid_combinatorial_explosion(spark):
    # Synthetic URLs. Each path omits a different template token, so no two of these tokens always co-occur.
    paths = [
        "/".join(f"part{n}" for n in range(40) if n != missing) for missing in range(40)
    ]
    rows = [
        (f"http://a.net/{path}", is_bad) for path in paths for is_bad in (True, False)
    ]
    assert mine_rules(table(spark, LABELLED_URLS_DDL, rows)).isEmpty()


def test_handles_empty_inputs(spark):
    empty_urls_df = table(spark, LABELLED_URLS_DDL, [])
    empty_rules_df = create_rules_df(spark, [])
    mined_rules_df = mine_rules(empty_urls_df)
    assert classify_urls(empty_urls_df, empty_rules_df, mined_rules_df).count() == 0
    assert (
        classify_urls(
            table(spark, "url string", [("http://a.org/",)]),
            empty_rules_df,
            mined_rules_df,
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_classifies_every_page(spark, tiny):
    verdicts = collect_sorted_tuples(url_verdicts(spark, tiny), "page_id", "verdict")
    assert sorted(page_id for page_id, _ in verdicts) == sorted(
        page["page_id"] for page in read_parquet_rows(tiny, "pages")
    )
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
