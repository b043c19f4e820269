import os
import struct
import zlib

import pytest
import zstandard

from churnwise.llm.token_files import Encoder, read_documents, token_index, write_token_files

TEXTS = [None, "", " ", "Hello, World's  end!!  it'll're 12½ ªº", "É È straße ŒUVRE ǅ", "İstanbul ΑΣ Σ", "a\x1cb\x85c\xa0d e", "<|endoftext|> x", "naïve é", "x" * 5000, "don't _a_ 3.14", "\x00\x01 a"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_of_whole_texts(spark, small_dir, vocabulary):
    encode = Encoder(vocabulary)
    assert encode.by_word
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(300).collect()] + TEXTS[1:]
    for text in texts:
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(encode(text)).cast("I")) == ids, text[:80]


def test_every_character_gives_the_ids_of_whole_texts(vocabulary):
    encode = Encoder(vocabulary)
    for c in map(chr, range(0x300)):
        for text in (c, f"a{c}b", f"{c}liyev 1{c} {c}"):
            ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
            assert list(memoryview(encode(text)).cast("I")) == ids, (hex(ord(c)), text)


def test_round_trip(spark, vocabulary, tmp_path):
    docs = [(7 * i % 12, t, 1) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame([*docs, docs[3], (None, "x", 1)], "doc_id long, text string, n_tokens int").repartition(4)
    files = write_token_files(frame, f"file://{tmp_path}/tokens", vocabulary, 2)
    encode, start = Encoder(vocabulary), 0
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_index(files).collect()}
    want = {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        ids = encode(text or "") + struct.pack("<I", 2)
        want[i] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert got == want
    for r in files.collect():
        whole = list(read_documents(r.file))
        assert list(read_documents(r.file, {whole[-1][0]})) == whole[-1:]
        with open(r.file[7:], "rb") as f:
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read() == b"".join(ids for _, ids in whole)


def test_damage_is_found(spark, vocabulary, tmp_path):
    frame = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    name = write_token_files(frame, f"file://{tmp_path}/tokens", vocabulary, 2).first().file[7:]
    data = bytearray(open(name, "rb").read())
    data[-10] ^= 1  # in the checksum
    open(name, "wb").write(data)
    with pytest.raises(ValueError):
        list(read_documents(f"file://{name}"))


def test_empty_table(spark, vocabulary, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_index(write_token_files(empty, f"file://{tmp_path}/tokens", vocabulary, 2)).count() == 0
