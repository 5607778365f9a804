import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_0 string"


def _words(start, count, step=7):
    return " ".join(f"{'abcdefghij'[(k * step) % 10]}lorem{'klmnopqrst'[k % 10]}" for k in range(start, start + count))


# The contact data are made up for the test.
def test_stages_keep_clean_documents_and_columns(spark, scratch):
    item = "seven brave wizards brew a green potion at dawn while the town sleeps quietly"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {1: _words(0, 60), 2: _words(0, 60), 3: f"{_words(100, 40, 3)} {item}", 4: None, 5: "12 34", 6: f"write to me@mail.example.com {_words(50, 30, 9)}"}
    rows = [(k, text, "xx", "s", len(text or ""), "clash") for k, text in texts.items()] + [(None, _words(7, 50, 11), None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) in ({1, 6, None}, {2, 6, None})
    assert kept[6]["text"].startswith("write to <email> ") and kept[6]["n_chars"] == len(kept[6]["text"])


def test_an_empty_table_passes_all_stages(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
