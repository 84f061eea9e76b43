"""The corpus pipeline on a small table made for the test."""

import random

import corpus_pipeline

WORDS = "a river runs past the old mill where people meet every morning to talk about weather and bread".split()


def test_every_stage_takes_effect_and_extra_columns_stay(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(200)]
    for i in range(0, 60, 2):
        texts[i] = " ".join([texts[i], *["blorgfrat zugnimp"] * 3, texts[i + 1][:40]])  # invented insults, made up for the test
    passage = "é" + " ".join(rng.choices(WORDS, k=150))
    texts += [None, "", "123", texts[101], texts[103] + passage, passage + texts[105]]
    rows = [(i, t, "en", "s", len(t or ""), i, "own", 7) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score long, passage string, bits int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 60 and i % 2 == 0)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema.simpleString() == docs.schema.simpleString()
        found = {r.doc_id: r for r in after.collect()}
        assert all(r.score == i and r.passage == "own" and r.bits == 7 for i, r in found.items())
        kept.append(set(found))
        docs = spark.createDataFrame(list(found.values()), docs.schema)
    assert kept[0] - kept[1] <= set(range(0, 60, 2)) and len(kept[0] - kept[1]) > 25
    assert kept[1] - kept[2] == {200, 201, 202}
    assert 203 in kept[2] - kept[3]
    assert kept[3] == kept[4]
    assert not any(passage[1:] in r.text for r in found.values())
    assert all(r.n_chars == len(r.text) for r in found.values())
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == kept[4]


def test_repeated_passages_of_over_fifty_words_are_cut(spark, tmp_path):
    rng = random.Random(2)
    passage = " ".join(rng.choices(WORDS, k=55))
    assert len(passage) < 400
    own = [" ".join(f"{rng.choice(WORDS)}{rng.randrange(1000)}" for _ in range(60)) for _ in range(3)]
    docs = spark.createDataFrame([(0, f"{own[0]} {passage}"), (1, f"{passage} {own[1]}"), (2, own[2])], "doc_id long, text string")
    cut = {r.doc_id: r.text.strip() for r in corpus_pipeline.cut_repeats(spark, docs, str(tmp_path)).collect()}
    assert cut == dict(enumerate(own))


def test_empty_tables_pass_through(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_stay_when_no_document_states_its_language(spark, tmp_path):
    rows = [(0, "a river runs", None), (1, "été", None), (2, "123 ...", None), (3, "", None), (4, None, None), (5, "水", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {0, 1, 5}
