"""The corpus pipeline stage by stage on small made-up documents."""

import corpus_pipeline
from tests.llm.rows import PROSE


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    texts = [PROSE, PROSE, PROSE.title(), None, "123 456", "bread is baked from flour and water in a hot oven", "rain falls softly on green hills in the west"]
    rows = [(k, text, None if text is None else "en", "s", 0) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        assert after.columns == docs.columns
        docs = after
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 1, 2, 5, 6], [0, 2, 5, 6], [0, 5, 6]]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == [0, 5, 6]
    assert {r.sequence_id for r in packed.collect()} == {packed.first().sequence_id}


def test_documents_stay_if_no_language_can_be_learned(spark):
    texts = ["plain words", "des mots", None, "12 !?", ""]
    for label in (None, "und"):
        docs = spark.createDataFrame([(k, text, label) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
        assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, docs, "").collect()) == [0, 1]
