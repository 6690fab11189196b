"""Exact copies, near copies, recurring lines, personal data and quality on small tables."""

import random
import re
import time
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from errlens.llm import components, disclosure, exact_dedup, line_templates, quality, similarity_join

WORDS = ["the", "of", "Tree", "river", "stone", "a", "cloud", "été", "house", "seven", "blue", "walk"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice("bcdfgh") + rng.choice("klmnpr") for _ in range(n))


def test_exact_copies(odd):
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.equal_text_groups(odd).collect()}
    assert rows == {(1, 8, 3, False), (2, 8, 3, False), (8, 8, 3, True), (3, 3, 1, True), (None, None, 1, True),
                    (4, 5, 3, False), (5, 5, 3, True), (6, 6, 1, True), (7, 7, 1, True)}
    assert exact_dedup.equal_text_groups(odd.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_comparing_all(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets}


@pytest.mark.parametrize("outright", [True, False])
def test_near_copies_equal_comparing_all_pairs(documents, monkeypatch, outright):
    monkeypatch.setattr(similarity_join, "PAIRS_PER_ENTRY", 4 if outright else 0)
    rng, rows = random.Random(4), []
    for size in [3, 5, 8, 9, 11, 12, 13, 14, 16, 18, 20, 25, 40, 60, 90]:
        base = sentence(rng, size).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = [rng.choice(WORDS)] * rng.randint(0, 1)
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, " \n")]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.near_duplicate_groups(documents(rows)).collect()}
    assert got == groups_by_comparing_all(rows)


def test_shingles_of_long_texts_take_little_memory():
    text = sentence(random.Random(8), 500_000).encode()
    similarity_join.shingle_sets([b"a b c d e f"])
    tracemalloc.start()
    shingles_found, = similarity_join.shingle_sets([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shingles_found) == 499_996
    assert peak < 20 * len(text)


def test_shingles_are_the_same_wherever_they_stand():
    long = "Long" * similarity_join.BLOCK
    for text in (f"{long} b c d e", f"a {long} c d e f", f"a b c d {long}"):
        alone, = similarity_join.shingle_sets([text.encode()])
        for before in (1, similarity_join.BLOCK - 3, similarity_join.BLOCK - 1, 3 * similarity_join.BLOCK):
            assert (similarity_join.shingle_sets([b"x" * before, text.encode()])[1] == alone).all()
    one, other = similarity_join.shingle_sets([f"{long} b c d e".encode(), f"{long}g b c d e".encode()])
    assert one != other


def test_near_copies_in_partitions_that_begin_alike(spark):
    rng = random.Random(6)
    first, others = sentence(rng, 60), [sentence(rng, 60) for _ in range(6)]
    halves = [[(100 * half, first)] + [(100 * half + i, f"{text} {half}") for i, text in enumerate(others[::1 - 2 * half], 1)]
              for half in range(2)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(halves[0] + halves[1], 2), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.near_duplicate_groups(docs).collect()}
    assert got == groups_by_comparing_all(halves[0] + halves[1])


def test_near_copies_of_odd_rows(odd):
    got = sorted(((r[0] or 0), r[1], (r[2] or 0)) for r in similarity_join.near_duplicate_groups(odd).collect())
    assert [g for g in got if g[0] != 6] == [(0, 1, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4), (7, 1, 7), (8, 0, 8)]
    assert similarity_join.near_duplicate_groups(odd.limit(0)).count() == 0
    assert similarity_join.drop_near_duplicates(odd).columns == odd.columns


def test_recurring_lines_go_and_copies_stay(documents):
    rng = random.Random(1)
    notice = "This page was printed by user {} on request"
    rows = [(i, f"{sentence(rng, 30)}\n{notice.format(i)}\n{sentence(rng, 30)}") for i in range(8)]
    copied = sentence(rng, 20) + "\n" + sentence(rng, 20)
    rows += [(100 + i, f"{copied}\n{i} tail of words") for i in range(8)] + [(200, None), (201, "")]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(rows)).collect()}
    want = {i: "\n".join(t.split("\n")[::2]) if i < 100 else t for i, t in rows}
    assert got == want


def test_recurring_lines_go_from_short_texts_too(documents):
    rng = random.Random(10)
    notice = "This page may be copied under the terms of the licence"
    rows = [(i, f"{sentence(rng, 40)}\n{notice}") for i in range(12)] + [(100 + i, f"{sentence(rng, 3)}\n{notice}") for i in range(2)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(rows)).collect()}
    assert got == {i: t.split("\n")[0] for i, t in rows}


def test_long_passages_go_from_two_texts_on_but_near_copies_keep_them(documents):
    rng = random.Random(21)
    passage, quoted = sentence(rng, 60), sentence(rng, 55)
    rows = [(i, f"{sentence(rng, 70)}\n{passage}\n{sentence(rng, 20)}") for i in range(2)]
    rows += [(10 + i, f"{sentence(rng, 90)}\n{quoted} page {i}") for i in range(3)]
    shared, edited = sentence(rng, 60), [sentence(rng, 12) for _ in range(12)]
    rows += [(20 + i, "\n".join([shared, *(f"{'new' * i} {line} {'end' * i}" for line in edited)])) for i in range(3)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(rows)).collect()}
    want = {i: t if i >= 20 else "\n".join(line for line in t.split("\n") if passage not in line and quoted not in line) for i, t in rows}
    assert got == want


def test_recurring_lines_equal_a_plain_count(documents):
    rng = random.Random(22)
    pool = [sentence(rng, 9) for _ in range(30)]
    rows = [(i, "\n".join([sentence(rng, 40), *rng.sample(pool, rng.randint(0, 3)), sentence(rng, 40)])) for i in range(60)]
    rows += [(100 + i, t) for i, t in rows[:9]]
    holders = defaultdict(set)
    for _, text in rows:
        for line in text.split("\n"):
            holders[line].add(text)
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(rows)).collect()}
    assert got == {i: "\n".join(line for line in t.split("\n") if len(holders[line]) < line_templates.MIN_TEXTS) for i, t in rows}
    assert any(len(h) >= line_templates.MIN_TEXTS for h in holders.values()) and any(1 < len(h) < line_templates.MIN_TEXTS for h in holders.values())


def test_personal_data_and_telltale_words(documents, odd):
    # The names, addresses and numbers are made up for the test.
    rng = random.Random(2)
    rows = [(i, f"{sentence(rng, 9)} Zebulon writes {sentence(rng, 1)} zeb@example.org {sentence(rng, 9)}") for i in range(5)]
    rows += [(10 + i, f"{sentence(rng, 20)} writes the river") for i in range(40)]
    rows += [(60, "call +44 20 7946 0958 or 4111-1111-1111-1111 from 10.0.0.255, not 10.0.0.256"), (61, None)]
    got = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(rows)).collect()}
    assert got[60] == "call [PHONE] or [CARD] from [IP], not 10.0.0.256" and got[61] is None
    assert all("[EMAIL]" in got[i] and "Zebulon" not in got[i] and "writes" in got[i] for i in range(5))
    assert all(got[i] == t for i, t in rows if 10 <= i < 60)
    assert disclosure.sanitise(odd).columns == odd.columns and disclosure.sanitise(odd).count() == odd.count()
    assert disclosure.sanitise(odd.limit(0)).count() == 0


def test_telltale_words_go_wherever_they_stand(documents):
    # The name and the address are made up for the test.
    rng = random.Random(7)
    rows = [(i, f"Zebulon {sentence(rng, 30)} Zebulon {sentence(rng, 1)} zeb@example.org {sentence(rng, 30)} ZEBULON") for i in range(5)]
    rows += [(5, f"{sentence(rng, 20)} zebulon")] + [(10 + i, sentence(rng, 20)) for i in range(3_000)]
    got = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(rows)).collect()}
    assert not any("zebulon" in text.lower() for text in got.values())
    assert all(got[i] == t for i, t in rows if i >= 10)


def test_copies_of_a_document_hide_no_telltale_word(documents):
    # The name and the address are made up for the test.
    rng = random.Random(8)
    rows = [(i, f"{sentence(rng, 9)} Zebulon {sentence(rng, 1)} zeb@example.org {sentence(rng, 9)}") for i in range(5)]
    rows += [(100 + i, rows[0][1]) for i in range(300)] + [(1_000 + i, sentence(rng, 20)) for i in range(500)]
    got = disclosure.sanitise(documents(rows))
    assert got.where("text LIKE '%Zebulon%'").count() == 0


def test_address_spans_equal_the_plain_pattern():
    rng = random.Random(3)
    for _ in range(5_000):
        text = "".join(rng.choice(["a", "b.c", "@", "@x.y", ".", "-", " ", "%", "é", "_", "x@y.zz"]) for _ in range(rng.randint(0, 14)))
        plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        assert disclosure.emails(text) == [m.span() for m in plain], text


# The plain patterns of each kind; addresses, cards and numbers in the test are made up.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in match.split(".")),
            "card": 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_spans_of_all_kinds_equal_the_plain_patterns():
    rng, parts = random.Random(8), ["4111 1111 1111 1111", "+49 (30) 123-4567", "10.0.0.256", "10.0.0.25", ".", "1", "-", " ", "+", "a@b.c", "@", "x", "79927398713"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        want = [(m.start(), number, m.end()) for number, (kind, pattern) in enumerate(PLAIN.items())
                for m in re.finditer(pattern, text) if holds(kind, m[0])]
        assert disclosure.personal_data(text) == sorted(want), text


def test_a_text_full_of_addresses_takes_seconds():
    text = " ".join(f"name{i} user{i}@host{i % 90}.example" for i in range(50_000))
    began = time.process_time()
    near = disclosure._near(text, disclosure.personal_data(text))
    assert time.process_time() - began < 20
    assert len(near) == 50_000 and near[7]["words"] == [f"name{i}" for i in range(5, 11)]


def test_quality_on_held_out_documents(spark, documents, odd):
    rng, rows, good = random.Random(5), [], {}
    for i in range(400):
        good[i] = i % 4 > 0
        text = sentence(rng, 40)
        rows.append((i, text if good[i] else re.sub(" ", "!! ", text.upper())))
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items() if i < 200] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(documents(rows), labels).collect()}
    assert sum((i in kept) == good[i] for i in range(200, 400)) >= 195
    # Without labels nothing is rejected, whatever the rows are.
    assert quality.keep_good(odd, labels.limit(0)).count() == odd.count()
    assert quality.keep_good(odd.limit(0), labels).count() == 0


def test_toxic_documents_of_good_quality_go(spark, documents):
    # The insults are made up for the test.
    rng = random.Random(9)
    toxic = {i: i % 5 == 0 for i in range(400)}
    rows = [(i, f"{sentence(rng, 30)} {rng.choice(['grobnik', 'snarfel']) if toxic[i] else ''} {sentence(rng, 10)}") for i in toxic]
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.keep_good(documents(rows), labels).collect()}
    assert sum((i in kept) != toxic[i] for i in range(200, 400)) >= 195


def test_sparse_sites_shrink_more(spark):
    sites = spark.createDataFrame([("big", 100.0, 1000, .5), ("small", 0.0, 2, .5), ("even", 500.0, 1000, .5)], "host string, good double, n long, p double")
    rate = {r["host"]: r["rate"] for r in quality._shrunk(sites, "p").collect()}
    assert rate["big"] < 0.15 and rate["small"] > rate["big"] and abs(rate["even"] - 0.5) < 1e-9
