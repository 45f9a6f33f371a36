"""Each stage of the corpus pipeline on a small table with odd rows. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, cut string, _id string, component_id string"


def _text(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labels and benchmark; documents come from each test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("item", _text(77, 30)), (None, None), ("empty", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1.0, 0.0) for i in range(20)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality double, toxic double").write.parquet(f"{folder}/labels.parquet")
    return folder


def _docs(spark, texts):
    rows = [(i, t, "en", "s", None if t is None else len(t), "clash", "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _left(result):
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=repr)


ODD = [(None, None), (40, None), (41, ""), (42, " \n")]


def test_one_of_each_group_of_copies_stays(spark, folder):
    base = _text(1, 120)
    texts = [(5, base), (6, base), (7, base + " end"), (8, _text(2, 120)), (8, _text(2, 120)), *ODD]
    assert _left(P.keep_one_of_each_group(spark, _docs(spark, texts), folder)) == sorted([t for t in texts if t[0] not in (6, 7)], key=repr)


def test_passages_are_cut_from_later_documents(spark, folder):
    passage = _text(3, 60)
    texts = [(1, f"é {passage} one"), (2, f"two {passage}"), (3, passage), *ODD]
    result = P.remove_repeated_passages(spark, _docs(spark, texts), folder)
    assert result.columns == _docs(spark, []).columns and {r["cut"] for r in result.collect()} == {"clash"}
    left = dict(_left(result))
    assert left[1] == texts[0][1] and left[2] == "two" and 3 not in left and len(left) == 2 + len(ODD)
    assert {r["doc_id"]: r["n_chars"] for r in result.collect()}[2] == 3


def test_benchmark_items_are_found(spark, folder):
    texts = [(1, f"{_text(5, 40)} {_text(77, 30)} {_text(6, 40)}"), (2, _text(7, 80)), *ODD]
    assert _left(P.drop_benchmark_leaks(spark, _docs(spark, texts), folder)) == sorted(texts[1:], key=repr)


def test_all_stages_in_a_row(spark, folder, tmp_path):
    texts = [(i, _text(100 + i, 150)) for i in range(20)] + [(30, _text(100, 150)), *ODD]
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    _docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed = P.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} >= set(range(20)) and 30 not in {r["doc_id"] for r in packed}
    assert max(r["offset"] + r["length"] for r in packed) <= 2048


def test_stages_on_an_empty_table(spark, folder):
    for _, stage in P.STAGES:
        assert stage(spark, _docs(spark, []), folder).count() == 0
