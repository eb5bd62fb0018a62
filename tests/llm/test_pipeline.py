"""The stages of the corpus pipeline, one after another."""

import random

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, f"{data_dir}/odd").write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert docs.columns == columns, name
        if number < 3:
            assert 0.7 * before < docs.count() <= before, name
    assert docs.where("ids_sha256 IS NULL OR n_tokens = 0").isEmpty()


def test_repeated_rows_and_ids_leave_every_text_once(spark, scratch):
    rng = random.Random(2)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(90)) for _ in range(8)]
    shared = " ".join(str(rng.randrange(10**6)) for _ in range(60))
    ids = [1, 2, 2, None, None, 5, 6, None]
    texts[6:] = [f"{t} {shared}" for t in texts[6:]]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[3], rows[3], (7, texts[5] + " 1", "en", "web", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:4]):
        stage(spark, docs, "").write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    found = [(r["doc_id"], r["text"].strip()) for r in docs.collect()]
    expected = [(i, t.removesuffix(shared).strip()) for i, t in zip(ids, texts)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_passages_of_short_words_are_cut(spark):
    passage = " ".join(str(100 + i) + "s" * (i % 2) for i in range(51))
    assert 220 <= len(passage) < 250
    rows = [(i, f"{'xyz'[i]} begins {passage} {'xyz'[i]} ends") for i in range(3)]
    cut = corpus_pipeline.cut_repeated_passages(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert all(len(r["text"]) < 30 for r in cut.collect())


def test_stages_leave_columns_alone_that_share_names_with_their_own(spark):
    rng = random.Random(3)
    names = ["number", "epoch", "epochs", "row", "spans", "possible", "ledger", "component_id"]
    rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(60)), "web", *[str(777 + i)] * len(names))
            for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for _, stage in corpus_pipeline.STAGES[1:4]:
        found = stage(spark, docs, "").collect()
        assert found and all(r[n] == str(777 + r["doc_id"]) for r in found for n in names)


def test_each_text_is_cut_and_encoded_by_one_worker_at_a_time(spark, docs, capsys):
    def python_steps(stage):
        stage(spark, docs, "").explain()
        return capsys.readouterr().out

    assert python_steps(corpus_pipeline.cut_repeated_passages).count("ArrowEvalPython") == 1
    assert python_steps(corpus_pipeline.encode).count("MapInArrow") == 1
