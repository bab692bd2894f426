"""Operators that learn, by their accuracy on held-out documents, and their results on odd rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from unirec.llm import language_id, quality_classifier, quality_rules, queries, url_filter


@pytest.fixture(scope="module")
def corpus(data_root):
    return f"{data_root}/sf0.01"


def test_quality_scores_on_held_out_documents(spark, corpus, odd_documents):
    scores = queries.quality_scores(spark, corpus)
    labels = queries.table(spark, corpus, "labels")
    seen = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert seen > 0.95
    assert quality_classifier.classify_quality(odd_documents, labels).count() == odd_documents.count()
    nothing = quality_classifier.classify_quality(odd_documents, labels.limit(0))
    assert {r.score for r in nothing.collect()} == {0.5}


def test_languages_of_held_out_documents(spark, corpus, odd_documents):
    found = queries.document_languages(spark, corpus).where("held_out")
    right = found.join(queries.table(spark, corpus, "documents").where("lang is not null"), "doc_id")
    assert right.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(odd_documents, odd_documents).collect()}
    assert odd[1] == odd[2] == odd[3] == odd[9] == ("und", 0.0)
    assert {r.lang_pred for r in language_id.identify_languages(odd_documents, odd_documents.limit(0)).collect()} == {"und"}


def test_words_of_a_mixed_text_get_their_own_language():
    english, german = b"the cat and the other thing with them", b"der Hund und nicht die Katze auch noch"
    model = language_id.fit_languages([english + b"\n" + english] * 20 + [german + b"\n" + german] * 20, ["en"] * 20 + ["de"] * 20)
    de, en = language_id.Labeller(model).shares([english + b" " + german])[0]
    assert 0.35 < de < 0.65 and 0.35 < en < 0.65


def test_rules_drop_marked_up_junk(documents, odd_documents):
    def words(i, end):
        return " ".join(f"w{(i * 7 + k * k) % 5003:04}{end}".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(80))

    plain = [(i, words(i, ""), "en", "a") for i in range(200)]
    junk = [(1000 + i, words(i, "###"), "en", "a") for i in range(20)]
    kept = {r.doc_id for r in quality_rules.judge_quality(documents(plain + junk)).where("kept").collect()}
    assert kept == {r[0] for r in plain}
    assert quality_rules.judge_quality(odd_documents).count() == odd_documents.count()
    assert quality_rules.judge_quality(odd_documents.limit(0)).count() == 0


def test_url_rules_and_verdicts(spark, corpus):
    urls = ["http://A.Example.NET/en/x", "http://example.net/de/", "http://badexample.net", "https://x.org/fr/?a#b", "no scheme", None, "http://q.example.com/de/1?x=/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de/", "net/", "block")
    assert got[2][:3] == ("badexample.net", "", None)
    assert got[3] == ("x.org", "/fr/", "org/fr/", "allow")
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6] == ("q.example.com", "/de/1", "example.com/de/", "block")
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert queries.url_verdicts(spark, corpus).where("verdict is null").count() == 0


def test_block_rates_count_every_labelled_url_by_its_exact_suffix(spark):
    hosts = [(f"s{i % 7}.site{i % 1500}.{'com' if i % 3 else 'net'}", float(i % 5 == 0)) for i in range(6000)]
    urls = [(i, f"http://{host}/{i}", host, "/", label) for i, (host, label) in enumerate(hosts)]
    featured = url_filter.lexical_features(spark.createDataFrame(urls, "page_id long, url string, host string, path string, label double"))
    tables = url_filter.block_rates(featured)
    for name, size in url_filter.SUFFIXES.items():
        labels = {}
        for host, label in hosts:
            labels.setdefault(".".join(host.split(".")[-size:]), []).append(label)
        got = {r[0]: r[1] for r in tables[name].collect()}
        assert got == {suffix: (sum(seen) + 1) / (len(seen) + 2) for suffix, seen in labels.items()}


def test_odd_urls_get_verdicts(spark):
    long = "http://long.example.com/" + "a/" * 200_000
    urls = [long, long, "http://a.net/", "http://a.net/", None, "", "http://x.org/fr/", "http://only.info/?" + "&" * 50]
    pages = spark.createDataFrame([(i // 2, u, "x", 1.0) for i, u in enumerate(urls)], "page_id long, url string, suffix string, label double")
    got = url_filter.judge_urls(pages, queries.URL_RULES).collect()
    assert len(got) == len(urls) and {r.verdict for r in got} <= {"allow", "block"}
    assert len({r.verdict for r in got if r.host == "long.example.com"}) == 1


def test_no_text_is_shuffled_by_its_language(spark, odd_documents):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = language_id.chosen_texts(odd_documents, 5, 20_000)
        plan = chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(lang#\d+, draw#\d+", plan) and not re.search(r"hashpartitioning\(lang#\d+, \d+", plan)


def test_pipeline_stages_pass_on_the_columns_of_documents(spark, data_root, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, f"{data_root}/sf0.01"), name)
        if name != "encoding":
            assert docs.columns == before.columns
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
