"""The stages one after another on small made-up documents."""

import random

import corpus_pipeline


def test_stages_reject_merge_cut_and_mix(spark):
    rnd = random.Random(8)
    text = lambda n: " ".join(rnd.choice(["thon", "er", "anin", "ed"]) + str(rnd.randint(0, 99)) for _ in range(n))
    shared, near = text(60), text(200)
    rows = [(i, text(120), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, near, "en", "s0", 0), (101, near + " more", "en", "s0", 0), (102, near, None, "s1", 0),
             (200, text(80) + " " + shared, "en", "s1", 0), (201, shared + " " + text(80), None, "s1", 0),
             (300, "123 456", "en", "s1", 0), (301, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
        assert name == "pieces" or docs.columns == columns
    assert not {300, 301} & set(seen["language"]) and seen["language"][102]["lang"] == "en"
    assert 100 in seen["near_duplicates"] and not {101, 102} & set(seen["near_duplicates"])
    cut = seen["repeated_passages"]
    assert shared in cut[200]["text"] and shared not in cut[201]["text"]
    assert cut[5]["text"] == seen["language"][5]["text"]
    assert set(seen["source_mix"]) == set(cut) == set(seen["pieces"])
    assert all(len(r["segmentations"]) == 2 for r in seen["pieces"].values())


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def test_different_texts_with_one_id_stay_and_repeated_rows_merge(spark):
    words = lambda seed, n: " ".join(str(random.Random(seed).random())[2:8] + str(i) for i in range(n))
    rows = [(1, words(1, 50), "en", "a", 0), (1, words(2, 50), "en", "a", 0), (1, words(2, 50), "en", "a", 0),
            (None, words(3, 50), "en", "a", 0), (None, words(4, 50), "en", "a", 0), (7, words(4, 50), "en", "a", 0),
            (8, None, None, None, None), (9, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept)) == sorted(
        [(1, words(1, 50)), (1, words(2, 50)), (0, words(3, 50)), (7, words(4, 50)), (8, ""), (9, "")])


def test_repeated_passes_of_a_document_are_segmented_differently(spark):
    docs = spark.createDataFrame([(1, "some words to be written in pieces " * 5, "en", "a", 0)] * 4, SCHEMA)
    found = corpus_pipeline.write_in_pieces(spark, docs, "").collect()
    assert len({str(r.segmentations) for r in found}) == 4


def test_most_random_letters_are_rejected_and_clean_texts_kept(spark, data_root):
    rnd = random.Random(2)  # the added texts are made up
    junk = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(600)) for _ in range(20)]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    added = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(junk)], "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(
        spark, docs.unionByName(added, allowMissingColumns=True), "").select("doc_id").collect()}
    lettered = docs.where("regexp_like(text, '\\\\p{L}')").count()
    assert sum(i < 0 for i in kept) <= 10
    assert sum(i >= 0 for i in kept) >= 0.995 * lettered


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.count() == 0


def test_run_writes_every_stage_and_survives_odd_rows(spark, data_root):
    import os

    out = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert "segmentations" in out.columns and out.count() > 0
