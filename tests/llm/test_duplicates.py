from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict

import xxhash

from aeolis.llm import decontamination, exact_dedup, line_dedup, passages, simhash
from aeolis.llm.components import connected_components
from aeolis.llm.cuckoo import CuckooFilter
from tests.llm.conftest import ODD_TEXTS

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_equal_texts_match_grouping_by_normalised_text(odd_docs):
    groups = defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        groups[(text or "").translate(LOWER)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    for words in (1, 1 << 10):
        assert {tuple(r) for r in exact_dedup.exact_duplicates(odd_docs, filter_words=words).collect()} == expected


def test_equal_texts_keep_one_of_repeated_rows(ragged_docs):
    rows = exact_dedup.exact_duplicates(ragged_docs).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) + 1
    assert sum(r.kept for r in rows) == len({(t or "").translate(LOWER) for t in ODD_TEXTS})


def test_lines_come_back_when_documents_go(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(1, line), (2, f"{line.upper()}  \nb"), (3, f"c\n {line}"), (4, None)], "doc_id long, text string")
    index = line_dedup.LineIndex.empty(docs).add(docs)
    cleaned = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.clean(docs).collect()}
    assert cleaned == {1: ("", 1, 1), 2: ("b", 2, 1), 3: (f"c\n {line}", 2, 0), 4: ("", 1, 0)}
    fewer = index.remove(docs.where("doc_id = 1"))
    assert {r.n_dropped for r in fewer.clean(docs).collect()} == {0}
    again = fewer.add(docs.where("doc_id = 1"))
    assert {r.doc_id for r in again.clean(docs).where("n_dropped > 0").collect()} == {1, 2}


def test_lines_are_found_without_filters_too(odd_docs):
    full, none = (line_dedup.LineIndex.empty(odd_docs, buckets=b).add(odd_docs).clean(odd_docs) for b in (1 << 8, 1))
    assert {r.doc_id for r in full.where("n_dropped > 0").collect()} == {6, 11}
    assert sorted(full.collect(), key=lambda r: r.doc_id) == sorted(none.collect(), key=lambda r: r.doc_id)


def test_cuckoo_filter_holds_what_was_added_and_not_deleted():
    import numpy as np
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 3500, dtype=np.uint64)
    found = CuckooFilter(1 << 10)
    assert found.add(hashes) and found.has(hashes).all()
    found.delete(hashes[:1000])
    assert found.has(hashes[1000:]).all() and found.has(hashes[:1000]).mean() < 0.02
    assert not CuckooFilter(1).add(hashes[:20])


def test_repeated_passages_leave_only_their_first_place(odd_docs, no_docs):
    rows = {r.doc_id: r for r in passages.without_repeated_passages(odd_docs).collect()}
    assert rows[9].n_removed == 0 and rows[10].text == "Own start. " and rows[10].removed == [1, 2]
    assert rows[7].n_removed == 399 and rows[8].n_removed == 400
    assert rows[0].text == "" and rows[3].text == "Word"
    assert passages.without_repeated_passages(no_docs).count() == 0


def test_long_sentences_count_as_passages(spark):
    long = " ".join(f"word{i}" for i in range(40)) + ". "
    docs = spark.createDataFrame([(1, f"Here. {long}There."), (2, f"Now. {long}Then.")], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert rows == {1: f"Here. {long}There.", 2: "Now. Then."}


def test_passages_repeat_in_scripts_without_spaces(spark):
    chinese = "山上的雪在春天慢慢融化成小溪。溪水流过村庄旁边的田地和果园！"  # made up, as is the Thai
    thai = "หิมะบนภูเขาละลายในฤดูใบไม้ผลิ น้ำไหลผ่านหมู่บ้านและทุ่งนาใกล้สวนผลไม้ "
    docs = spark.createDataFrame([(1, chinese), (2, f"今天很冷。{chinese}明天下雨。"), (3, chinese), (4, f"{thai}วันนี้"),
                                  (5, f"อากาศดี {thai}พรุ่งนี้")], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in passages.without_repeated_passages(docs).collect()}
    assert rows == {1: chinese, 2: "今天很冷。明天下雨。", 3: "", 4: f"{thai}วันนี้", 5: "อากาศดี พรุ่งนี้"}


def test_benchmark_items_match_exact_containment(spark):
    chance = random.Random(3)
    words = lambda n: [chance.choice(["red", "green", "blue", "grey", "pink", "gold", "teal", "plum"]) + str(chance.randrange(9)) for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([4, 5, 12, 30, 60, 100])}
    docs = {}
    for i in range(60):
        item = list(items[i % 6])
        for _ in range(i // 12):
            item[chance.randrange(len(item))] = "changed"
        docs[i] = words(50) + item + words(300)
    shingles = lambda w, n: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() for n in [min(5, len(item))]
                if len(shingles(item, n) & shingles(text, n)) >= 0.8 * len(shingles(item, n))}
    table = lambda rows, name: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()] + [(None, "x"), (99, None)],
                                                     f"{name} long, text string")
    found = decontamination.contaminated(table(docs, "doc_id"), table(items, "item_id"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 20 < len(expected) < 60


def test_short_items_leak_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "So: Paris is BIG, they say"), (2, "Paris, which is big"), (3, "yes"), (4, ""), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris is big?"), (2, "Yes!"), (3, "..."), (4, "Paris is big they say so")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(1, 1, 1.0), (3, 2, 1.0)}


def _fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def test_fingerprints_follow_their_definition(odd_docs):
    found = {r.doc_id: int(r.fingerprint, 16) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {i: _fingerprint(t) for i, t in enumerate(ODD_TEXTS)}


def test_every_link_within_the_radius_is_found(spark):
    chance = random.Random(5)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = [chance.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        start = chance.choice(prints)
        for bit in chance.sample(range(64), chance.randint(1, 5)):
            start ^= 1 << bit
        prints.append(start)
    prints = sorted(set(prints))
    root = {p: p for p in prints}
    while True:
        lower = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
        if lower == root:
            break
        root = lower
    groups = lambda roots: {frozenset(p for p in roots if roots[p] == r) for r in roots.values()}
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    for direct in (4096, 2):
        linked = connected_components(simhash.fingerprint_links(table, 3, direct)).collect()
        found = {p: signed(p) for p in prints} | {r.node % (1 << 64): r.root for r in linked}
        assert groups(found) == groups(root)
