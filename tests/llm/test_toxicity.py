import random

from churnwise.llm.toxicity import Lexicon, Matcher, folded, learn_lexicon, toxicity


def test_folding():
    assert folded("Ídi0t, іdіоt!  1D1OT\u200b") == " idiot idiot idiot "
    assert folded("") == "  "


def test_phrases_and_length():
    m = Matcher(Lexicon({"trash": 2.0}, ("trash can",)))
    assert m.weight("the trash can is full") == 0
    assert m.weight("you trash") > m.weight("you trash" + " word" * 100) > 0
    assert m.weight("ultratrash") == 0 < m.weight("TR4SHY")
    assert m.score("") == m.score("word") < 0.5 < m.score("trash trash")


def test_learns_from_labels(spark):
    # Insults made up for the test, among neutral words.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [rng.choice("one two three four five six".split()) + str(rng.randrange(9)) for _ in range(rng.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["blorgheid", "blorgen", "bl0rg", "Snarf!"]))
        elif i % 43 == 0:
            words += ["snarf", "valley"]
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame([*rows, (1000, None, None), (None, "x", 1)], "doc_id long, text string, toxic int")
    docs, labels = frame.select("doc_id", "text", frame.toxic.alias("score")), frame.select("doc_id", "toxic")
    lexicon = learn_lexicon(docs, labels.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in toxicity(docs, lexicon).collect()}
    assert set(got) == {r[0] for r in rows} | {1000}
    assert sum((got[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 300) >= 290


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(docs, learn_lexicon(docs, empty)).first().score < 0.5
    assert toxicity(docs.where("doc_id > 1"), learn_lexicon(docs.where("doc_id > 1"), empty)).count() == 0


def test_folding_gives_plain_words():
    # Made up for the test: marks, look-alikes, stand-ins, hidden characters and signs.
    assert folded("") == folded("  _-! ") == "  "
    assert folded("ÀB_c­d—3nd, с́аt\x1fd0g中文") == " ab cd end cat dog中文 "
    assert folded("$h1p…\n(@t)") == " ship at "
