import os

import corpus_pipeline
from marquee.llm.decontamination import contaminated
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.store import stored


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.select(columns).exceptAll(before.select(columns).distinct()).count() == 0 or name == "source mix"
        assert name == "source mix" or docs.columns == columns
        seen.append(docs)
    good, known, single, clean, mixed = seen
    assert good.where("text IS NULL OR text = ''").count() == 0
    assert near_duplicates(single).where("n_links > 0").count() == 0
    assert contaminated(clean, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    assert clean.count() > 0.6 * 1000
    assert mixed.count() == mixed.select("doc_id", "copy").distinct().count() and mixed.agg({"copy": "max"}).first()[0] <= 3


def test_only_texts_in_unlearned_languages_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text rlike '[a-z]'").select("doc_id", "text", "lang")
    # Sentences made up for the test.
    foreign = [
        "Никто не знал, что делать дальше, потому что время шло очень быстро, а люди всё ещё ждали ответа.",
        "Nikt nie wiedział, co robić dalej, ponieważ czas płynął bardzo szybko, a ludzie wciąż czekali na odpowiedź.",
    ]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, stored(docs.union(more), "test-languages"), folder)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(r.doc_id or 0 for r in docs.collect())


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, "12 + 3", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_one_row_of_each_class_stays_with_repeated_and_missing_ids(spark, words):
    texts = [words(200, seed) for seed in range(4)]
    whole = [" ".join(t) for t in texts]
    near = [" ".join([*t[:-1], "other"]) for t in texts]
    rows = [(1, whole[0]), (1, whole[0]), (2, near[0])]  # the smallest id is repeated
    rows += [(None, whole[1]), (None, whole[1]), (None, near[1])]  # no id at all
    rows += [(None, whole[2]), (7, near[2]), (5, whole[2])]
    rows += [(5, whole[3])]  # an id used twice for different texts
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4
    assert {(1, whole[0]), (5, whole[2]), (5, whole[3])} < set(kept)
    assert [t in (whole[1], near[1]) for i, t in kept if i is None] == [True]


def test_empty_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-empty")
        assert docs.count() == 0


def test_columns_named_like_results_pass_through(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", "-5 AS score", "'mine' AS size", "'mine' AS lang_pred", "-7 AS copy", "'mine' AS target", "'mine' AS doc_at")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-names")
        assert docs.columns[: len(columns)] == columns
        own = docs.select("score", "size", "lang_pred", "copy", "target", "doc_at").distinct().collect()
        assert [tuple(r) for r in own] == [(-5, "mine", "mine", -7, "mine", "mine")]
    assert docs.columns[len(columns) :] == ["copy_"]


def test_benchmark_texts_go_without_an_id_and_common_words_stay(spark, words, tmp_path):
    item = words(30, 5)
    items = [(1, " ".join(item)), (2, "w7"), (3, "unheard of riddle")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, " ".join(words(300, i, vocabulary=50))) for i in range(40)]
    leaked = [(None, " ".join([*words(50, 90), *item])), (77, " ".join([*item, "end"])), (78, "an unheard of riddle " + rows[0][1])]
    docs = spark.createDataFrame(rows + leaked + [(None, None), (None, "clean")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.collect()[:40] + docs.collect()[43:]))
