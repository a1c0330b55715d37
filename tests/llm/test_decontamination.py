import random

from tests.llm.rows import documents, saved
from tradelake.llm.decontamination import benchmark_leaks, build_index, indexes, without_benchmark_items


def test_finds_what_brute_force_finds(spark, tmp_path):
    rng = random.Random(6)
    vocabulary = ["the", "of", "and"] * 40 + ["w" + str(i) for i in range(400)]
    passage = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, passage(n)) for i, n in enumerate([12, 20, 45, 60, 150, 30, 3])]
    docs = [(i, " ".join(passage(rng.randint(1, 400)))) for i in range(60)]
    leaked = set()
    for n, (i, words) in enumerate(items):
        for k, text in enumerate((words, words[:-1] + [words[-1] + "!!"], words[: len(words) // 2])):
            before, after = passage(rng.randint(0, 300)), passage(80)
            docs.append((1000 + 10 * n + k, " ".join(before + text + after).title()))
            if k < 2:
                leaked.add((1000 + 10 * n + k, str(i)))
    docs += [(5000, None), (5001, ""), (None, " ".join(items[1][1])), (1000, "a repeated id")]
    leaked.add((None, "1"))
    saved(documents(spark, docs, "hits"), tmp_path, "documents")
    saved(spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "")], "item_id long, text string"), tmp_path, "benchmark")
    got = benchmark_leaks(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == leaked
    source = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = without_benchmark_items(spark, source, str(tmp_path))
    assert kept.columns == source.columns and kept.count() == len(docs) - len(leaked)


def test_case_does_not_matter_in_any_script(spark, tmp_path):
    # items made up for the test
    items = ["¿Qué año nació el señor Núñez? Él nació en España según los papeles", "Wie groß ist die Straße? Größer als üblich, außen weiß und öfter naß",
             "Ποιος είναι ο πιο μεγάλος ποταμός της χώρας; Ο Αλιάκμονας είναι αυτός", "Какой город стоит на этой реке? Это старый город Ярославль"]
    docs = [(10 * i + k, f"before {text} after") for i, item in enumerate(items) for k, text in enumerate((item, item.upper(), item.lower()))]
    saved(documents(spark, docs), tmp_path, "documents")
    saved(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), tmp_path, "benchmark")
    got = benchmark_leaks(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in got} == {(i, str(i // 10), 1.0, 1.0) for i, _ in docs}


def test_items_of_few_words(spark, tmp_path):
    items = ["photosynthesis", "blue whale", "river Nile, Egypt", "four score and seven", "one two three four five"]
    docs = [(10 * i + k, text) for i, item in enumerate(items) for k, text in enumerate((item, f"some words, {item}! " + "and more " * 200))]
    docs += [(100, "a whale that is blue"), (101, "Egypt has the Nile river"), (102, "seven and four score"), (103, "blue")]
    saved(documents(spark, docs), tmp_path, "documents")
    saved(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), tmp_path, "benchmark")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, str(tmp_path)).collect()} == {(i, str(i // 10)) for i, _ in docs if i < 100}


def test_empty_tables(spark, tmp_path):
    saved(documents(spark, [(1, "some text")]), tmp_path, "documents")
    saved(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    assert benchmark_leaks(spark, str(tmp_path)).count() == 0
    assert without_benchmark_items(spark, documents(spark, [(1, "some text")]), str(tmp_path)).count() == 1
    assert len(build_index([], []).terms) == 0


def test_many_items_are_searched_in_parts(spark):
    items = spark.createDataFrame([(i, f"word{i} and more") for i in range(50)], "item_id long, text string")
    parts = list(indexes(items, per_index=10))
    assert len(parts) == 5 and sorted(int(i) for p in parts for i in p.items) == list(range(50))
