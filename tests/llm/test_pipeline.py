import corpus_pipeline


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    toxic, clean = ({r.doc_id for r in labels if r.toxic == t} for t in (1, 0))
    left, counts = docs, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = corpus_pipeline.stored(stage(spark, left, small_dir), "test")
        assert left.columns == docs.columns
        counts.append({r.doc_id for r in left.select("doc_id").collect()})
    assert len(clean - counts[0]) <= 0.02 * len(clean) and len(toxic - counts[0]) >= 0.7 * len(toxic)
    assert counts[1] == counts[0] and 0.7 * len(counts[1]) < len(counts[2]) < len(counts[1])
    packed = corpus_pipeline.pack(spark, left, small_dir)
    assert packed.count() == left.count()


def test_extra_columns_come_out_as_they_went_in(spark, small_dir):
    names = ["_doc", "_copy", "removed_lines", "copies", "listed", "whole"]
    docs = spark.createDataFrame(
        [(i, f"line {i} of a text\nthe same words in every text\nline {i}", "en", f"s{i % 2}", 9, *[f"{n}{i}" for n in names]) for i in range(12)],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names),
    )
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns
        rows = left.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
