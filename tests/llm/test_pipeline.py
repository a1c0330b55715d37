"""The whole way from raw documents to packed sequences, on small tables made up for the test."""

import random

import corpus_pipeline
from tests.llm.rows import documents, saved


def made_up(spark, folder, docs):
    saved(docs, folder, "documents")
    saved(spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 200)], "doc_id long, quality int, toxic int"), folder, "labels")
    saved(spark.createDataFrame([(1, "which word comes after the ninth word of this made up question and its answer")], "item_id long, text string"), folder, "benchmark")


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    rows = [(i, text(40) + (" grolf snarfel" if i % 4 == 0 else "")) for i in range(200)]
    copied, leak = text(60), "which word comes after the ninth word of this made up question and its answer"
    rows += [(300, copied), (301, copied), (302, copied), (303, f"{text(5)} {leak} {text(5)}"), (304, text(9000)), (305, None), (306, ""), (307, "\0 \n\n ")]
    made_up(spark, str(tmp_path), documents(spark, rows + rows[1:3], "offset"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got if r.length > 1}  # one token alone is the end of an empty text
    assert len(kept & {300, 301, 302}) == 1 and 303 not in kept and 304 in kept
    toxic, clean = set(range(0, 200, 4)), {i for i in range(200) if i % 4}
    assert len(kept & clean) > 0.95 * len(clean) and len(kept & toxic) < 0.2 * len(toxic)
    used = {}
    for r in got:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in places) <= 1024 for places in used.values())


def test_pipeline_on_an_empty_table(spark, tmp_path):
    made_up(spark, str(tmp_path), documents(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
