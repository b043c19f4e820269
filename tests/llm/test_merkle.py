from pyspark.sql import functions as F

from churnwise.llm import merkle
from churnwise.llm.queries import run_merkle_fingerprints


def test_neighbours_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RANGE_BYTES", 60)
    docs = [(3 * i - 40, f"text {i}. " * (i % 7)) for i in range(60)] + [(1000, None)]
    frame = spark.createDataFrame([*docs, docs[5]], "doc_id long, text string").withColumn("range", F.lit("x")).repartition(4)
    got = {r.doc_id: (r.text, r.next_text) for r in merkle.with_next(frame).collect()}
    texts = [t or "" for _, t in docs]
    assert got == {d: (t, n) for (d, _), t, n in zip(docs, texts, texts[1:] + texts[:1])}


def test_fingerprints_tell_edits(spark):
    text = "One two, three. Four five.\nSix seven!\n\nEight: nine. " * 5
    rows = [(text, text), (text, text.replace("Six", "6", 1)), (text, "Other words."), ("", ""), ("", "a"), ("a b", "a  b")]
    a, b = (merkle.fingerprint(merkle.tree(F.col(c))) for c in "ab")
    got = spark.createDataFrame(rows, "a string, b string").select(a.alias("x"), b.alias("y")).select("x", "y", merkle.likeness(F.col("x"), F.col("y")).alias("near"), merkle.changed_clauses(F.col("x"), F.col("y")).alias("at")).collect()
    assert [r.x == r.y for r in got] == [r[0] == r[1] for r in rows]
    assert got[0].near == 1 and 0.8 < got[1].near < 1 and got[2].near == 0 and got[3].near == 1
    assert got[1]["at"] == [3]


def test_text_without_punctuation_keeps_its_unchanged_half(spark):
    plain = "words and more words from someone who did not mark any end of them "
    code = "function(a){return a.id+modes[a.kind]}"
    han = "".join(map(chr, range(0x4E00, 0x4E80)))
    rows = [(t * 2, t + "QXZ" * 20) for t in (plain, code, han)]
    a, b = (merkle.fingerprint(merkle.tree(F.col(c))) for c in "ab")
    got = spark.createDataFrame(rows, "a string, b string").select(merkle.likeness(a, b).alias("near")).collect()
    assert all(0.3 < r.near < 1 for r in got)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(5, "a")], "doc_id long, text string")
    assert [(r.text, r.next_text) for r in merkle.with_next(one).collect()] == [("a", "a")]
    assert merkle.with_next(one.where("doc_id < 0")).count() == 0


def test_each_text_is_cut_once(spark, tmp_path):
    rows = [(1, "One two, three.\n\nFour and five"), (2, None), (4, ""), (4, ""), (7, "One two, three.\n\nFour and five"), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    report = run_merkle_fingerprints(spark, str(tmp_path))
    # One tree of the text and one of its edited form.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("ISO-8859-1") == 2
    got = {r.doc_id: (r.n_chars, r.near_edited, r.near_next) for r in report.collect()}
    assert report.count() == 4 and got.keys() == {1, 2, 4, 7}
    assert got[2] == (0, 1.0, 1.0) and got[4][:2] == (0, 1.0)
    assert got[7][2] == 1.0 and 0 < got[1][1] < 1


def test_likeness_of_equal_and_missing_fingerprints(spark):
    root = "a" * merkle.ROOT
    rows = [(f"{root}/0000000100000002", f"{root}/00000003"), ("", ""), (root, root), (None, f"{root}/00000001"), (None, None)]
    near = merkle.likeness(F.col("a"), F.col("b"))
    assert [r.near for r in spark.createDataFrame(rows, "a string, b string").select(near.alias("near")).collect()] == [1.0] * 5
