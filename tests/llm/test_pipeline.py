import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, words):
    """Made-up words, all different between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(words)]


def _lines(words):
    return "\n".join(" ".join(words[i : i + 10]) for i in range(0, len(words), 10))


@pytest.fixture
def corpus(spark, scratch):
    passage, item = _lines(_prose(100, 80)), " ".join(_prose(200, 30))
    replaced = _prose(1, 300)
    replaced[5::60] = ["changed"] * 5  # in different lines, so that no passage of 50 equal words is left
    texts = {
        1: " ".join(_prose(1, 300)),
        2: " ".join(replaced),
        3: _lines(_prose(3, 100)) + "\n" + passage,
        4: passage + "\n\n \n",  # only a later copy and blank lines
        5: passage + "\n" + _lines(_prose(5, 100)),
        6: " ".join(_prose(6, 60)) + " " + item + " " + " ".join(_prose(7, 60)),
        7: "too short",
        8: None,
        9: " ".join(_prose(9, 3000)),
    }
    rows = [(key, text, "en", "web", len(text or "")) for key, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_takes_out_its_own(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        rows = {r["doc_id"]: r for r in docs.collect()}
        assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
        left.append(sorted(rows))
    assert left == [[1, 2, 3, 4, 5, 6, 9], [1, 2, 3, 5, 6, 9], [1, 3, 5, 6, 9], [1, 3, 5, 9]]
    assert rows[5]["text"] == _lines(_prose(5, 100))


def test_packed_documents_are_whole(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert sorted(tokens) == [1, 3, 5, 9]
    assert {key: sum(r["length"] for r in pieces if r["doc_id"] == key) for key in tokens} == tokens


def test_pipeline_without_documents(spark, scratch, corpus):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/empty/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{scratch}/empty/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
