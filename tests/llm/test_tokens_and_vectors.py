"""Token ids against the libraries, packing, archives and neighbour search."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from errlens.llm import byte_bpe, neighbours, packing, token_counts, warc

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORD_FILE = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "word_bpe_49k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [*" \n\t\r'sdtreab12éÉ.,-<|>\0", "́", "\xa0", "\x1c", "\x85", "　", "日", "🎉", "Σ", "İ", "²", "<|endoftext|>", "'ll", " the",
          " I'm", "   ", "ᄀ", "ᅡ", "Å"]


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 16))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=byte_bpe.text_encoder(RANKS, byte_bpe.SPLIT_PATTERN).vocabulary.ranks,
                             special_tokens={})


def test_byte_bpe_equals_the_library(library):
    found = texts(6_000)
    ids = byte_bpe.text_encoder(RANKS, byte_bpe.SPLIT_PATTERN).encode(found)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in found]


def test_edited_table_equals_a_new_one():
    vocabulary, rng = byte_bpe.text_encoder(RANKS, byte_bpe.SPLIT_PATTERN).vocabulary, random.Random(2)
    for _ in range(300):
        data = bytes(rng.choice(b"abcdetheing n") for _ in range(rng.randint(1, 400)))
        start = rng.randint(0, len(data))
        stop = rng.randint(start, len(data))
        table, edited = vocabulary.replace(vocabulary.extend([-1], data), data, start, stop, b"the" * rng.randint(0, 2))
        assert table == vocabulary.extend([-1], edited)
        assert vocabulary.extend(table, edited + b"thing") == vocabulary.extend([-1], edited + b"thing")


def test_decoding_gives_the_text_back(odd):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd)).collect()
    assert Counter(r["decoded"].decode() for r in rows) == Counter(r["text"] or "" for r in odd.collect())
    assert byte_bpe.encode_texts(odd.limit(0)).count() == 0


def test_word_tokens_equal_the_library():
    plain, own = Tokenizer.from_file(WORD_FILE), packing.word_tokenizer(WORD_FILE)
    for text in texts(6_000, 2):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_counts_follow_edits(documents, odd, library, monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 5)
    rng, count = random.Random(3), lambda t: len(library.encode_ordinary(t))
    for text in texts(1_500, 3):
        own = token_counts.segments(text)
        tokens, chars = token_counts.tree([count(s) for s in own]), token_counts.tree([len(s) for s in own])
        for new in texts(3, text):
            start = rng.randint(0, len(text))
            stop = rng.randint(start, len(text))
            want = text[:start] + new + text[stop:]
            text, _ = token_counts.apply_edit(text, tokens, chars, start, stop, new, count)
            assert text == want and tokens[1] == count(text) and chars[1] == len(text)
    edits = F.expr("array(named_struct('start', 2L, 'stop', 900L, 'new', ' x'), null, named_struct('start', -5L, 'stop', 1L, 'new', 'y'))")
    rows = token_counts.recount_after_edits(token_counts.token_trees(odd).withColumn("edits", edits)).collect()
    assert len(rows) == odd.count() and all(r["n_tokens_edited"] == count(r["text"]) for r in rows)


def test_pieces_fill_few_sequences(spark, odd, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_SHARE", 100)
    rng = random.Random(4)
    lengths = [rng.choice([1, 7, 40, rng.randint(1, 64), 64]) for _ in range(3_000)]
    path = packing.settle(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), "lengths")
    places = packing.pack(path, 64).collect()
    by_sequence = {}
    for r in places:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in by_sequence.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 64
    assert Counter(lengths) == Counter(r["length"] for r in places)
    # No packing needs fewer: all tokens have to fit, and no two pieces of over half a sequence share one.
    least = max(-(-sum(lengths) // 64), sum(n > 32 for n in lengths))
    assert len(by_sequence) <= 1.01 * least
    pieces = packing.settle(packing.token_pieces(odd, keep_ids=True), "odd")
    assert packing.pack(pieces).where("doc_id = 1").select("length", "piece").collect() == [(1, 0)]
    assert packing.pack(packing.settle(pieces.limit(0), "none")).count() == 0


def test_search_ends_branches_that_cannot_waste_less(monkeypatch):
    # Few fillings may be looked at: the best one takes none of the 50, and the small pieces can't make up for one taken.
    monkeypatch.setattr(packing, "SEARCH_STEPS", 20)
    counts = {1: 3, 2: 3, 3: 3, 45: 2, 50: 1}
    assert sum(packing.best_filling(sorted(counts), counts, 90)) == 90


def test_thousands_of_empty_documents_share_sequences(documents):
    pieces = packing.settle(packing.token_pieces(documents([(i, "") for i in range(5_000)])), "empty")
    places = {(r["sequence_id"], r["offset"]) for r in packing.pack(pieces).collect()}
    assert places == {(i // packing.CAPACITY, i % packing.CAPACITY) for i in range(5_000)}


def test_archives_give_every_capture_back(spark, tmp_path):
    # Payloads with record separators and headers inside are made up to mislead a careless reader.
    html = [None, "", "<p>a</p>", "<p>a</p>", "x\r\n", "\r\n\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\nabc", "é" * 70_000, "<p>a</p>"]
    rows = [(i, f"http://e.org/{i}\r\nX: y" if i else None, h, "own") for i, h in enumerate(html)] + [(8, "u", "<p>a</p>", "own"), (None, "n", "z", "own")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, capture string"), str(tmp_path / "w"))
    got = warc.assemble(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert len(got) == len(rows) and all(r["request"] and r["metadata"] for r in got)
    kept = Counter(r["response"]["payload"].decode() for r in got if r["response"]["warc_type"] == "response")
    assert kept == Counter({h or "" for _, _, h, _ in rows})
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    assert Counter(r["response"]["payload_digest"] for r in got) == Counter(digest(h) for _, _, h, _ in rows)


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    data = rng.standard_normal((3_000, 24)).astype("float32")
    data[100:400] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(7, data[7].tolist()), (9_000, None), (9_020, [0.0] * 24), (None, [1.0] * 24),
                                                            (9_040, [float("nan")] * 24), (9_060, [None] * 24), (9_080, [1.0])]
    table = neighbours.settle(neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vectors")
    got = {}
    for r in neighbours.nearest(table.where("vec_id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = data.astype("float64"), 0
    for q in range(0, 3_000, 20):
        scores = (exact * exact[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(3_000), -scores)) if i != q][:20]
        hits += len({i for i, _ in got[q]} & set(best))
        assert len(got[q]) == 20 and np.allclose([s for _, s in got[q]], [scores[i] for i, _ in got[q]])
        if 100 <= q < 400:
            assert [i for i, _ in got[q]] == best
    assert set(got) == set(range(0, 3_000, 20)) and hits >= 0.9 * 20 * 150
    few = table.where("vec_id < 5")
    assert neighbours.nearest(few, few, 20).groupBy("query_id").count().where("count <> 4").count() == 0
    assert neighbours.nearest(few, few.limit(0), 20).count() == 0
