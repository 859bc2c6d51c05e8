"""Token operators against the tokenizers library."""

import hashlib
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from visitmart.llm import bpe, token_counts, token_files
from visitmart.llm.words import library_encoder, word_hashes


def encoded(tokenizer_dir, name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    ids = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return tokenizer, ids


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_round_trip_equals_the_library(docs, no_docs, texts, tokenizer_dir):
    tokenizer, ids = encoded(tokenizer_dir, "byte_bpe_50k.json", texts)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    found = sorted(map(tuple, bpe.round_trip_digests(docs, path).collect()))
    decoded = [tokenizer.decode(i, skip_special_tokens=False).encode() for i in ids]
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert found == [(n, len(i), sha(packed(i)), sha(d)) for n, (i, d) in enumerate(zip(ids, decoded))]
    assert bpe.round_trip_digests(no_docs, path).count() == 0


def test_long_pieces_equal_the_library(tokenizer_dir):
    strings = ["ab" * 400, " " * 700 + "x", "日本語" * 200, "=-" * 300, "<|endoftext|>" * 2 + "z" * 257, "", "short"]
    _, want = encoded(tokenizer_dir, "byte_bpe_50k.json", strings)
    ids, counts = bpe.PrefixEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json")).encode_words(strings)
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(i) for i in want]


def test_encoding_takes_little_memory_beside_the_vocabulary(tokenizer_dir):
    texts = pa.array([" ".join(f"word{i % 97}" for i in range(25_000))] * 64)
    encode = bpe._encoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json")).encode
    sizes = [len(ids) for ids, _ in encode(texts[:1])]
    tracemalloc.start()
    total = sum(len(ids) for ids, _ in encode(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 64 * sizes[0]
    assert peak < 25 << 20


def test_encoded_documents_leave_the_worker_before_their_batch_ends(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = pa.array([" ".join(f"word{i % 97}" for i in range(25_000)), None, ""] * 192)
    encode = bpe.stepwise_encoder(path).func
    one = next(encode(iter([texts[:1]])))[0].as_py()
    tracemalloc.start()
    rows = sum(len(part) for part in encode(iter([texts, texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 2 * len(texts)
    assert peak < 25 << 20 < 192 * len(one)

    docs = spark.createDataFrame(enumerate(texts[:7].to_pylist()), "doc_id long, text string")
    found = dict(bpe.encode_documents(docs, path).collect())
    assert found == {i: one if i % 3 == 0 else b"" for i in range(7)}


def test_words_next_to_punctuation_equal_the_library(tokenizer_dir):
    strings = ["One.two,\nTHREE., a.) b,c 'S. x.'s", "é.e\u0301, Σ.a,Σ", "a.<|endoftext|>,b 1.2,3", ""]
    _, want = encoded(tokenizer_dir, "word_bpe_49k.json", strings)
    (found,) = library_encoder(os.path.join(tokenizer_dir, "word_bpe_49k.json")).encode(pa.array(strings))
    assert found[0].tolist() == sum(want, []) and np.diff(found[1]).tolist() == [len(i) for i in want]


def test_counts_are_cached_by_content(spark, docs, texts, tokenizer_dir, scratch):
    _, ids = encoded(tokenizer_dir, "byte_bpe_50k.json", texts)
    path, cache = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), f"{scratch}/cache"
    want = [(n, len((t or "").encode()), len(i), len(i) > 1024) for n, (t, i) in enumerate(zip(texts, ids))]
    for _ in range(2):
        assert sorted(map(tuple, token_counts.count_tokens(spark, docs, path, cache).collect())) == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_sentencepiece_counts(spark, docs, texts, tokenizer_dir, scratch):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(spark, docs, path, f"{scratch}/cache").select("doc_id", "n_tokens").collect()
    assert dict(map(tuple, found)) == {n: len(model.encode(t or "")) for n, t in enumerate(texts)}


def test_token_files_give_all_ids_back(spark, docs, no_docs, texts, tokenizer_dir, scratch):
    _, ids = encoded(tokenizer_dir, "word_bpe_49k.json", texts)
    path, start, want = os.path.join(tokenizer_dir, "word_bpe_49k.json"), 0, []
    for n, i in enumerate(ids):
        want.append((n, start, len(i) + 1, zlib.crc32(packed([*i, 2]))))
        start += len(i) + 1
    assert sorted(map(tuple, token_files.token_file_digests(spark, docs, path, f"{scratch}/a", 2).collect())) == want
    assert token_files.token_file_digests(spark, no_docs, path, f"{scratch}/b", 2).count() == 0


@pytest.mark.parametrize("top", [1, 200, 60_000, 20_000_000])
def test_blocks_of_any_id_width(top):
    import io

    ids = np.random.default_rng(top).integers(0, top, 70_001).astype(np.uint32)
    block = token_files.encode_block(np.array([5, 9]), np.array([1, 70_000]), ids)
    ((doc_ids, counts, found),) = token_files.decode_blocks(io.BytesIO(block))
    assert doc_ids.tolist() == [5, 9] and counts.tolist() == [1, 70_000] and (found == ids).all()


def test_words_that_differ_by_length_and_one_byte_have_other_hashes():
    short = [chr(c) for c in range(33, 127)]
    words = [w + "\0" * n for w in short for n in range(7)]
    _, hashes = word_hashes(pa.array([" ".join(words)]))
    assert len(set(hashes.tolist())) == len({w.lower() for w in words})
