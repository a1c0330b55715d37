"""The three trained models: accuracy on made-up texts outside the training, and defined results for odd rows."""

import random

import numpy as np
import pytest

from tests.llm.rows import documents, saved
from tradelake.llm.language import document_languages, fit_language_model
from tradelake.llm.quality import document_quality, fit_rules
from tradelake.llm.toxicity import fit_toxicity_model, document_toxicity, train_nnpu, without_toxic

ALPHABETS = {"aa": ["ba", "lo", "mi", "ke"], "bb": ["zür", "xö", "qu", "vy"]}
ODD = [(9000, None), (9001, ""), (9002, "123 !?"), (9003, "zürxö" * 40_000), (None, "balo mike"), (9004, "balo"), (9004, "balo")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two invented languages; every third text is marked junk, and every fifth holds an invented slur."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(1200):
        lang = "ab"[i % 2] * 2
        words = ["".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 60))]
        if i % 5 == 0:
            words[rng.randrange(20)] = "grumpf"
        if i % 3 == 0:
            words = [w + "$$$" for w in words]
        docs.append((i, " ".join(words), lang))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    path = str(tmp_path_factory.mktemp("tables"))
    saved(documents(spark, docs + ODD, "score"), path, "documents")
    saved(spark.createDataFrame(labels + [(None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int"), path, "labels")
    return path


def held_out(result):
    return [r for r in result if r.held_out and r.doc_id is not None and r.doc_id < 9000]


def test_language(spark, folder):
    got = document_languages(spark, folder).collect()
    assert len(got) == 1200 + len(ODD)
    test = held_out(got)
    assert np.mean([r.lang_pred == "ab"[r.doc_id % 2] * 2 for r in test]) > 0.97
    odd = {r.doc_id: r for r in got if r.doc_id and r.doc_id >= 9000}
    assert [odd[i].lang_pred for i in (9000, 9001, 9002, 9003)] == ["und", "und", "und", "bb"]


def test_quality(spark, folder):
    got = document_quality(spark, folder).collect()
    assert len(got) == 1200 + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in held_out(got)]) > 0.97


def test_toxicity(spark, folder):
    got = document_toxicity(spark, folder).collect()
    assert len(got) == 1200 + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in held_out(got)]) > 0.97


def test_toxic_documents_go_and_the_rest_keeps_its_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = without_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert not {i for i in ids if i is not None and i < 1200 and i % 5 == 0} and len(ids) == 960 + len(ODD)


def test_empty_tables_and_missing_labels(spark, folder, tmp_path):
    saved(documents(spark, []), tmp_path, "documents")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    saved(labels.limit(0), tmp_path, "labels")
    for query in (document_languages, document_quality, document_toxicity):
        assert query(spark, str(tmp_path)).count() == 0
    saved(documents(spark, [(1, "balo mi")]), tmp_path, "documents")
    assert document_languages(spark, str(tmp_path)).first().lang_pred == "und"
    assert 0 <= document_quality(spark, str(tmp_path)).first().score <= 1
    assert document_toxicity(spark, str(tmp_path)).first().predicted == 0


def test_the_risk_uses_the_prior():
    rng = np.random.default_rng(0)
    positive = np.ones((200, 1), np.float32)
    mixture = (rng.random((2000, 1)) < 0.3).astype(np.float32)
    weights, bias = train_nnpu(positive, mixture, 0.3)
    assert weights[0] + bias > 1 and bias < -1


def test_rules_find_a_conjunction():
    x = np.random.default_rng(1).random((2000, 10))
    y = ((x[:, 2] > 0.5) & (x[:, 7] <= 0.3)).astype(float)
    model = fit_rules(x, y)
    assert any({k for k, *_ in rule} == {2, 7} for rule in model.rules)


def test_rare_toxic_words_have_enough_evidence(spark):
    # texts made up for the test: one toxic text in 200 has the word that tells
    docs = spark.range(18000).selectExpr("id AS doc_id", "IF(id < 6000 AND id % 200 = 0, 'some plain words rarecurse', 'some plain words') AS text")
    model = fit_toxicity_model(docs, docs.where("doc_id < 6000"), 0.3)
    assert (model.place < len(model.weights) - 1).any()


def test_language_training_with_clashing_columns(spark):
    docs = documents(spark, [(i, "ein Satz" if i % 2 else "a sentence", "de" if i % 2 else "en") for i in range(20)])
    model = fit_language_model(docs.selectExpr("*", "'x' AS id", "'y' AS n", "'z' AS part"), steps=2)
    assert model.languages == ["de", "en"]
