"""Test URL rule matching and the accuracy of the boosted trees. All URLs are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import BoostingOptions, fit_trees
from tallyhouse.llm.url_filter import apply_rules, fit_url_model, classify_urls
from tests.llm.corpora import create_corpus_df, generate_text

PAGES_SCHEMA = "page_id bigint, url string"
NO_RULE_MATCH = None, None
CASES = {
    None: ("", "", *NO_RULE_MATCH),
    "": ("", "", *NO_RULE_MATCH),
    "example.com/en/": ("", "", *NO_RULE_MATCH),
    "://": ("", "", *NO_RULE_MATCH),
    "http://example.com": ("example.com", "", *NO_RULE_MATCH),
    "http://example.com?a=/en/": ("example.com", "", *NO_RULE_MATCH),
    "http://example.com/": ("example.com", "/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en#/": ("example.com", "/en", "com/", "allow"),
    "HTTP://M.Example.COM/en/1?x#y": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://É.example.net/fr/a\nb": ("É.example.net", "/fr/a\nb", "net/fr/", "block"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://intranet/es/": ("intranet", "/es/", *NO_RULE_MATCH),
    "http://example.net:80/es/": ("example.net:80", "/es/", *NO_RULE_MATCH),
    "a?b://example.org/http://example.com/": (
        "example.org",
        "/http://example.com/",
        *NO_RULE_MATCH,
    ),
    "http://example.org/"
    + "ab" * 50_000: ("example.org", "/" + "ab" * 50_000, *NO_RULE_MATCH),
}


def generate_labelled_urls(rng, count):
    for page_id in range(count):
        subdomain, path = generate_text(rng, 1), generate_text(
            rng, rng.randint(1, 3)
        ).replace(" ", "/")
        blocked = [
            f"http://{subdomain}.example.org/{rng.getrandbits(90)}",
            f"http://{subdomain}.example.org/{path}?a=b&c=d&e=f&g=h&i=j",
            f"http://{subdomain}.example.test/{path}",
            f"http://{subdomain}.example.org/{path}.exe",
        ]
        allowed = [
            f"http://{subdomain}.example.org/{path}{suffix}"
            for suffix in ("", ".html", "?page=2")
        ]
        verdict, urls = rng.choice([("block", blocked), ("allow", allowed)])
        yield page_id, rng.choice(urls), verdict


def test_longest_matching_rule_applies_to_hosts_subdomains_and_paths(spark):
    result_df = apply_rules(
        create_corpus_df(spark, enumerate(CASES), PAGES_SCHEMA), queries.URL_RULES
    )
    assert {row.url: row[2:] for row in result_df.collect()} == CASES


def test_trees_classify_held_out_urls_without_python_udfs(spark, any_limits):
    schema = f"{PAGES_SCHEMA}, verdict string"
    urls_df = create_corpus_df(
        spark, generate_labelled_urls(random.Random(10), 900), schema
    )
    model = fit_url_model(urls_df.where("page_id < 600"), BoostingOptions(trees=4))
    held_out_df = urls_df.where("page_id >= 600").withColumn("truth", col("verdict"))
    classified_df = classify_urls(held_out_df, [], model)
    assert (
        np.mean([row.verdict == row.truth for row in classified_df.collect()]) >= 0.97
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    train_df = spark.range(400).selectExpr("int(id % 20) AS a", "int(id / 20) AS b")
    train_df = train_df.withColumn(
        "label", expr("if(a = 0, NULL, (a > 5) != (b > 12))")
    )
    model, repartitioned_model = (
        fit_trees(
            train_df.repartition(num_partitions),
            ["a", "b"],
            "label",
            BoostingOptions(2, 2),
        )
        for num_partitions in (1, 7)
    )
    assert model == repartitioned_model
    assert train_df.where((model.probability() > 0.5) != col("label")).count() == 0


def test_edge_case_and_duplicate_rows_keep_rules_and_columns_without_training_data(
    spark,
):
    colliding_columns = (
        "host",
        "query",
        "entropy",
        "host_suffix",
        "scored",
        "ruling",
        "column_0",
        "_salt",
    )
    pages_df = create_corpus_df(
        spark, [(None, url) for url in [*CASES, *CASES]], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns({name: lit("mine") for name in colliding_columns})
    model = fit_url_model(apply_rules(pages_df.limit(0), queries.URL_RULES))
    classified_rows = classify_urls(pages_df, queries.URL_RULES, model).collect()
    assert len(classified_rows) == 2 * len(CASES)
    for row in classified_rows:
        *expected_fields, verdict = CASES[row.url]
        assert [row.host, row.path, row.rule, row.verdict] == [
            *expected_fields,
            verdict or "allow",
        ]
        assert row.block_score == 0.5 and all(
            row[name] == "mine" for name in colliding_columns[1:]
        )
    assert classify_urls(pages_df.limit(0), queries.URL_RULES, model).collect() == []


def test_query_assigns_verdict_to_every_page(spark, sample_dir):
    classified_rows = queries.url_verdicts(spark, sample_dir).collect()
    assert (
        len(classified_rows)
        == queries.read_corpus_table(spark, sample_dir, "pages").count()
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )
