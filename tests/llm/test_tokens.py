"""Token ids, packed sequences, token files and BPE in SQL equal those of the tokenizer libraries."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from failcast.llm import merges, packing, wavelet
from failcast.llm.tokens import byte_level_encoder, library_encoder, tokenizer_file

# Odd texts made up for these tests.
TEXTS = [None, "", " ", "a", "a  b\n c ", "It's  THE end... ", "x<|endoftext|>y <|ENDOFTEXT|>", "日本語 テスト x é́",
         "\x00\x1c a\t\tb", "aaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "word " * 5000, "ΣΑΣ Straße!! ###", "a", "١٢٣ 12345",
         "BELEDİYESİ. İ! İİ, İ İ", "Iİ), ı. DİYARBAKIR'DAKİ; x"]


def ids_of(name, texts, end=()):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [np.array([*e.ids, *end], np.uint32) for e in
            tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    # Columns with the names of results must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def test_encoders_agree_with_the_library():
    texts = [t or "" for t in TEXTS]
    for make, name in ((byte_level_encoder, "byte_bpe_50k.json"),
                       (lambda d: library_encoder(d, ""), "word_bpe_49k.json"),
                       (lambda d: library_encoder(d, " "), "byte_bpe_50k.json")):
        encode = make(tokenizer_file(name).read_text())
        for _ in range(2):  # the second time from memory
            assert encode(texts) == [x.tobytes() for x in ids_of(name, texts)]


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs, str(tokenizer_file("byte_bpe_50k.json")), capacity=64).collect()
    want = dict(enumerate(ids_of("byte_bpe_50k.json", TEXTS, [1])))
    for doc_id, ids in want.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(p.ids for p in pieces) == ids.tobytes()
        assert [p.start for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())


def test_packer_takes_the_level_of_least_squares():
    packer = packing.LevelPacker(10)
    rng = np.random.default_rng(1)
    for i, size in enumerate(rng.integers(1, 10, 300)):
        counts = packer.counts.copy()
        options = {}
        for level in [0, *np.flatnonzero(counts[:10 - size + 1])]:
            after = counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 10
            options[level] = int((after[1:10] ** 2).sum())
        assert options[packer.level_for(size)] == min(options.values())
        packer.add(i, b"abcd" * size)


def test_token_files(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    wavelet.write_token_files(docs, str(tokenizer_file("word_bpe_49k.json")), path, shard_bytes=5000)
    rows = wavelet.read_token_files(spark, path).orderBy("doc_id").collect()
    want = ids_of("word_bpe_49k.json", TEXTS, [2])
    assert [r.ids for r in rows] == [x.tobytes() for x in want]
    assert [r.start for r in rows] == list(np.cumsum([0] + [len(x) for x in want])[:-1])


def test_wavelet_matrix_lookups():
    ids = np.random.default_rng(2).integers(0, 40, 3000)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all()
    for at in (0, 511, 512, 2999):
        assert matrix.access(at) == ids[at]
    for token in (0, 7, 39):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1000) == (places < 1000).sum()
        assert [matrix.find(token, n) for n in range(len(places))] == places.tolist()
    assert matrix.count(63) == matrix.count(64) == 0
    with pytest.raises(IndexError):
        matrix.find(63, 0)


def test_merges_in_sql(docs):
    import tiktoken

    path = str(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=merges.PATTERN, mergeable_ranks=merges.read_ranks(path), special_tokens={})
    rows = merges.decode_ids(merges.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == np.array(known.encode_ordinary(text), np.uint32).tobytes()
        assert hashlib.sha256(r.bytes).digest() == hashlib.sha256(text.encode()).digest()


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert packing.pack_documents(none, str(tokenizer_file("byte_bpe_50k.json"))).collect() == []
    path = str(tmp_path / "none")
    wavelet.write_token_files(none, str(tokenizer_file("word_bpe_49k.json")), path)
    assert wavelet.read_token_files(spark, path).collect() == []
