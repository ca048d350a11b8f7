import corpus_pipeline


def test_only_near_copies_are_dropped(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(5, text("a")), (3, text("a")), (None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()}
    assert kept == set(rows) - {rows[0], rows[2]}


def test_mixing_scores_texts_once_and_keeps_every_document(spark):
    rows = [(i, f"{word} {i}", lang) for i, (word, lang) in enumerate([("the house", "en"), ("das Haus", "de"), ("la maison", "fr")] * 4)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, lang string")
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    assert {tuple(r) for r in mixed.collect()} == {*rows, (None, None, None)}
    assert mixed._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1  # the rate alone
