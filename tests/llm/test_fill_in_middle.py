"""Fill-in-the-middle texts against a plain version that cuts lists of units."""

import re
from hashlib import sha256

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from errlens.llm import fill_in_middle as fim

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plainly(doc_id, text: str):
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="abZ éß漢😀<P>SM1\n", max_size=40), st.integers(0, 10**6), st.integers(4, 50))
def test_small_frames_change_nothing(text, doc_id, size):
    frames = fim.frames_of(text.encode(), size)
    assert b"".join(zstandard.decompress(f["data"]) for f in frames) == text.encode()
    marked = any(m in text for m in ("<P>", "<S>", "<M>"))
    found = fim.transform(frames, marked, fim.draw(doc_id))
    output = b"".join(map(zstandard.decompress, found["output"]))
    assert (found["n"], found["form"], found["prefix_chars"], found["middle_chars"], output.decode()) == plainly(doc_id, text)
    assert b"".join(fim.restore(found["output"], found["form"])) == text.encode()


def test_documents_of_all_kinds(spark, documents, odd):
    docs = odd.unionByName(documents([(i, f"Word{i} and <S> marks" if i % 7 == 0 else f"naïve text {i}, " * i) for i in range(100, 200)]))
    given_rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=str)
    transformed = fim.fill_in_middle(fim.store_frames(docs))
    rows = fim.with_digests(transformed).collect()
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = [(i, *plainly(i, text)[:4], digest(plainly(i, text)[4]), digest(text)) for i, text in given_rows]
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    texts = sorted((tuple(r) for r in fim.training_texts(transformed).collect()), key=str)
    assert texts == sorted(((i, plainly(i, text)[1], plainly(i, text)[4]) for i, text in given_rows), key=str)


def test_an_empty_table(documents):
    assert fim.with_digests(fim.fill_in_middle(fim.store_frames(documents([])))).isEmpty()
