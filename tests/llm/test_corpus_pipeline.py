"""The stages of the corpus pipeline on small documents made up here, with repeated and missing ids."""

import os

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Tom has 5 apples. Tom buys 7 more at the old market. How many apples does Tom have now?"


def lake(spark, folder, rows):
    """A folder with documents and one benchmark item."""
    path = str(folder / "lake")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], DOCS), path


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_stages_with_repeated_and_missing_ids(spark, tmp_path):
    story = "the cat sat on the mat and the dog lay by the door all day long"
    other = "rain fell over the hills while the farmers carried hay into the barn"
    rows = [(1, story, "en"), (2, story, "en"), (3, other, "en"), (3, other + " b", "en"), (None, story, "en"), (None, f"x {QUESTION.upper()}", None), (4, QUESTION.lower(), "en"), (5, None, "en"), (6, "123 ...", "en")]
    docs, path = lake(spark, tmp_path, rows)
    known = corpus_pipeline.keep_known_languages(spark, docs, path)
    assert known.schema == docs.schema and {t for _, t in kept(known)} == {r[1] for r in rows[:7]}
    one = corpus_pipeline.keep_one_copy(spark, known, path)
    assert one.columns == docs.columns
    assert kept(one) == sorted([(1, story), (3, other), (4, QUESTION.lower()), (None, story), (None, f"x {QUESTION.upper()}")], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, one, path)
    assert kept(clean) == sorted([(1, story), (3, other), (None, story)], key=str)


def test_stages_pass_an_empty_table_on(spark, tmp_path):
    docs, path = lake(spark, tmp_path, [])
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, path)
        assert result.count() == 0
        docs = result if "text" in result.columns else docs
