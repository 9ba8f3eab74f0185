"""The corpus pipeline on documents that were made up for this test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randint(3, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    texts = {i: prose(rng.randint(60, 200)) for i in range(60)}
    passage, item = prose(60), prose(30)
    toxic = {100 + i: prose(80) + " vilegrub " + prose(5) for i in range(30)}
    copies = {200: texts[3], 201: texts[3].replace(" ", "  ").upper()}
    shared = {300: prose(50) + " " + passage, 301: passage + " " + prose(50)}
    leaked = {400: prose(40) + " " + item}
    odd = {500: None, 501: "", 502: "é"}
    rows = [(i, t, "en", "s", len(t or "")) for part in (texts, toxic, copies, shared, leaked, odd) for i, t in part.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*texts, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString(), name
    kept = {r.doc_id: r for r in docs.collect()}
    # 500 and 501 have no words and so the same fingerprint.
    assert set(kept) == set(texts) | {300, 301, 500, 502}
    assert all(kept[i].text == t for i, t in texts.items())
    assert kept[300].text == shared[300] and kept[301].text.strip() == shared[301][len(passage):].strip()
    assert kept[301].n_chars == len(kept[301].text) and kept[500].text is None
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} == set(kept)


def test_stages_take_empty_tables_and_repeated_ids(spark, tiny):
    empty = spark.createDataFrame([], SCHEMA)
    twice = spark.createDataFrame([(1, "one text", None, None, None), (1, "one text", None, None, None), (None, "another thing", None, None, 3)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tiny).count() == 0, name
        assert stage(spark, twice, tiny).count() == (2 if name == "near duplicates" else 3), name


def test_toxic_documents_go_when_an_id_repeats(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeinorst", k=rng.randint(3, 9))) for _ in range(3000)]
    toxic = {1000 + 7 * i: i % 3 == 0 for i in range(120)}
    # "vilegrub" is an insult made up for this test.
    rows = [(i, " ".join(rng.choices(vocabulary, k=60) + ["vilegrub"] * bad), "en", "s", 1) for i, bad in toxic.items()]
    labels = [(i, int(bad)) for i, bad in toxic.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for extra in (rows[1], (None, *rows[1][1:])):
        docs = spark.createDataFrame([*rows, extra], SCHEMA)
        kept = [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()]
        assert sorted(kept, key=str) == sorted([i for i, bad in toxic.items() if not bad] + [extra[0]], key=str)
