"""Quarantine, profiling and analytics jobs against their reference SQL."""

import random
from types import SimpleNamespace

import pytest

from ticketlake import catalog
from ticketlake.plans import analytics


def test_article_reach_with_many_keywords(spark):
    # Keywords, tickets and articles made up for this test.
    pick = random.Random(4)
    known = [f"word {i}" for i in range(130)]
    tickets = [(pick.sample(known, pick.randint(0, 4)),) for _ in range(400)]
    articles = {f"K{i}": pick.sample([*known, "unknown"], i % 6) for i in range(60)} | {None: known[:2], "none known": ["unknown"]}
    tables = SimpleNamespace(
        dictionary=SimpleNamespace(keywords=known),
        kept_lines=spark.createDataFrame(tickets, "keywords array<string>"),
        kb_keywords=spark.createDataFrame([(k, w) for k, words in articles.items() for w in words], "kb_id string, keyword string"),
        raw=SimpleNamespace(kb_articles=spark.createDataFrame([(k,) for k in articles], "kb_id string"), tickets=spark.range(1)),
    )
    found = analytics.kb_article_reach(tables)
    expected = {(k, len(words), sum(bool(set(words) & set(has)) for has, in tickets)) for k, words in articles.items()}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(articles)
    # sets of keywords are compared whole: no row is made for each keyword that a ticket and an article share
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [catalog.keyword_cooccurrence, catalog.kb_coverage_monthly, catalog.incident_bursts])
def test_texts_are_searched_for_keywords_once(spark, job, sf001):
    # what follows reads the stored keywords, not the exported lines
    assert not [f for f in job(spark, sf001).inputFiles() if "tickets_raw" in f]
