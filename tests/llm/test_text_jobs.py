from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aeolis.llm import jobs, language_id, mixing, personal_data, quality, repair, token_files
from tests.llm.conftest import ODD_TEXTS

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    chance = random.Random(2)
    rows = [(i, chance.choice(["a", "a", "a", "b", "c", None]), chance.randrange(1, 90), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    mixed = mixing.mixed_sources(docs).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    taken, target, sizes = defaultdict(int), {}, {}
    for r in mixed:
        taken[r.source] += r.copies * r["size"]
        target[r.source], sizes[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 2
    assert len(mixed) == 3000 and all(abs(taken[s] - target[s]) <= 90 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 for s in target)
    assert sorted(mixing.mixed_sources(docs.repartition(5)).select(*mixed[0].asDict()).collect()) == sorted(mixed)


def test_personal_data_spans(spark):
    text = "é mail me: a.b@c.org, 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, tel +49 (30) 123-4567."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in r.spans if s.base]
             for r in personal_data.personal_data(docs).collect()}
    assert found == {1: [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")],
                     2: [], 3: []}


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and sum(
        sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
}


def test_base_spans_equal_plain_matching(spark, ragged_docs, no_docs):
    chance = random.Random(4)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "a.b@c.org", "@x.y", "+49 (30) 123-4567",
              "+1", "12 34 56", "é", " ", ", ", "a", "7", "x@y", "5500000000000004"]
    texts = ["".join(chance.choice(pieces) for _ in range(chance.randrange(40))) for _ in range(300)] + ["a@b.co 10.1.1.1 " * 15_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_data(docs).collect():
        text = texts[row.doc_id]
        expected = [(k, m.start(), m.end()) for k, (form, valid) in enumerate(PLAIN.values()) for m in re.finditer(form, text)
                    if valid(m.group(), re.sub("[^0-9]", "", m.group()))]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == expected
    assert personal_data.personal_data(no_docs).collect() == []
    assert personal_data.personal_data(ragged_docs).count() == ragged_docs.count()


def test_classifier_adds_values_in_other_forms(spark):
    real = ["call (743) 555-3824 now", "ring 212-555-0187 today", "write to jane.doe [at] example [dot] org please", "card 3782 822463 10005 on file"]
    other = ["order 1234 5678 9012 34 shipped", "part 12 345.6789 fits", "number 1111 222222 33333 of many"]  # all made up
    docs = spark.createDataFrame(list(enumerate([*real, *other])), "doc_id long, text string")
    found = {r.doc_id: [(personal_data.KINDS[s.kind], r.text[s.start:s.end]) for s in r.spans]
             for r in personal_data.personal_data(docs).join(docs, "doc_id").collect()}
    assert found == {0: [("phone", "(743) 555-3824")], 1: [("phone", "212-555-0187")], 2: [("email", "jane.doe [at] example [dot] org")],
                     3: [("card", "3782 822463 10005")], 4: [], 5: [], 6: []}


def test_reliable_labelers_are_told_from_noise():
    real = personal_data.estimate_reliabilities({(True, True, True): 90, (True, True, False): 60, (False, False, True): 70, (False, False, False): 80})
    assert real[True, True, False] > 0.9 and real[False, False, True] < 0.1
    silent = personal_data.estimate_reliabilities({(True, True, None): 8, (True, None, None): 5, (False, False, None): 6})
    assert silent[True, None, None] > 0.5 > silent[False, False, None]


def test_languages_of_held_out_documents(spark):
    found = jobs.languages(spark, DATA).join(jobs.read_table(spark, DATA, "documents").select("doc_id", "lang"), "doc_id")
    tested = found.where("held_out and lang is not null and lang_pred <> 'und'")
    assert tested.where("lang = lang_pred").count() >= 0.95 * tested.count() > 0


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    model = language_id.fit_languages(odd_docs)
    rows = {r.doc_id: r for r in language_id.predict_language(odd_docs, model).collect()}
    assert {i for i, r in rows.items() if r.lang_pred == language_id.UNKNOWN} == {0, 1, 2}
    nothing = language_id.fit_languages(no_docs)
    assert {r.lang_pred for r in language_id.predict_language(odd_docs, nothing).collect()} == {language_id.UNKNOWN}


def test_long_texts_teach_with_all_their_parts(spark):
    junk, told = "zzxxqq " * 3000, "some plain words on a hill "
    docs = spark.createDataFrame([(1, junk + told * 800, "a"), (2, junk + "outras palavras simples " * 800, "b")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, letters=2000)
    assert model.predict(["plain words on some hill", "palavras outras simples"])[0] == ["a", "b"]


def test_only_letters_give_a_language():
    model = language_id.LanguageModel.fit({"a": ["some plain words"], "b": ["other words"]}, 100)
    without = ["\U0001F600\U0001F680", "\u2764\uFE0F", "\u0301 12", "", None]
    assert model.predict(without) == (["und"] * 5, [0.0] * 5)
    assert "und" not in model.predict(["\U00020000", "\U0001F600 plain", "\u00AA"])[0]


def test_languages_in_rare_letters_are_told_apart():
    common = "".join(map(chr, [*range(0x61, 0x7B), *range(0x3B1, 0x3C9), *range(0x430, 0x450)]))
    texts = {"latin": [common * 9], "ja": ["山の上に雪が降る。川の水は冷たい。"], "zh": ["山上正在下雪。河里的水很冷。"]}  # made up
    model = language_id.LanguageModel.fit(texts, 1000)
    assert model.predict(["雪が川に降る。", "河里正在下雪。", "山の水は冷たい", "山上的水很冷"])[0] == ["ja", "zh", "ja", "zh"]


def test_suffix_automaton_takes_exactly_the_substrings():
    text = [0, 1, 0, 0, 2, 1, 0, 1, 0, 0, 1]
    moves = language_id.suffix_automaton(text, 3)

    def accepted(run):
        state = 0
        for c in run:
            state = moves[state, c]
            if state < 0:
                return False
        return True

    parts = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    runs = [(a, b, c, d) for a in range(3) for b in range(3) for c in range(3) for d in range(3)]
    assert all(accepted(p) for p in parts) and all(accepted(r) == (r in parts) for r in runs)


def test_grammar_gives_the_ids_back():
    ids = np.array(random.Random(4).choices(range(40), weights=range(1, 41), k=20_000) + [7] * 999, np.uint32)
    first, rules, seq = repair.compress(ids)
    assert len(seq) < 0.8 * len(ids) and (repair.expand(first, rules, seq) == ids).all()
    lengths = repair.expansion_lengths(first, rules)
    for start, stop in [(0, 1), (123, 4567), (20_500, 20_999), (5, 5)]:
        assert (repair.expand_range(first, rules, lengths, seq, start, stop) == ids[start:stop]).all()


def test_grammar_leaves_no_frequent_pair():
    chance = random.Random(6)
    copied = [chance.randrange(5000) for _ in range(1000)]
    for largest in (4999, 70_000, 1 << 25):
        ids = np.array(copied * 64 + [largest], np.uint32)
        first, rules, seq = repair.compress(ids)
        assert len(seq) < len(ids) / 500
        lengths = repair.expansion_lengths(first, rules)
        assert lengths.max() > 16 and (repair.expand_range(first, rules, lengths, seq, 900, 2100) == ids[900:2100]).all()
        width, packed = repair.pack(seq, first + len(rules))
        assert len(packed) == width * len(seq) and (repair.expand(first, rules, repair.unpack(width, packed)) == ids).all()


def test_token_files_round_trip(spark, ragged_docs, no_docs, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain = tokenizers.Tokenizer.from_file(path)
    expected = [1]
    for text in ODD_TEXTS:
        expected += (plain.encode(text or "", add_special_tokens=False).ids + [1]) * 2
    for apart in (True, False):
        folder = f"{tmp_path}/tokens-{apart}"
        token_files.write_token_files(ragged_docs, folder, path, 1, words_apart=apart, block_tokens=500)
        rows = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == expected
        assert [r.doc_id for r in rows] == [None, *sorted([*range(len(ODD_TEXTS))] * 2)]
        assert token_files.read_range(spark, folder, 700, 1900) == expected[700:1900]
    token_files.write_token_files(no_docs, f"{tmp_path}/none", path, 1)
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_quality_follows_labels_and_small_sites_shrink(spark, odd_docs, no_docs):
    docs, labels = (jobs.read_table(spark, DATA, t) for t in ("documents", "labels"))
    found = jobs.text_quality(spark, DATA).join(labels.where("quality is not null"), "doc_id")
    right = found.where(labels["quality"].cast("boolean") == F.col("kept"))
    assert right.count() >= 0.8 * found.count() > 0
    blank = quality.fit_classifier(no_docs, labels)
    assert quality.site_quality(odd_docs, blank, host_col="source", path_col="lang").count() == len(ODD_TEXTS)


def test_special_tokens_are_encoded_as_the_library_does(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    texts = ["before <|ENDOFTEXT|> after", "before <|endoftext|> after", "<| Plain", "ÉCOLE école Ecole's", "NAÏVE, x<|endoftext|>y"]
    definition = open(path, encoding="utf-8").read()
    plain = token_files.Tokenizer.from_str(definition)
    found = token_files.Encoder(definition, apart=True).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_pipeline_stages_keep_the_columns_and_drop_copies(spark):
    docs = jobs.read_table(spark, DATA, "documents")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, DATA)
        assert docs.columns == jobs.read_table(spark, DATA, "documents").columns
    assert docs.count() > 0


def test_language_stage_keeps_short_texts_that_fit_several_languages(spark, monkeypatch):
    model = language_id.LanguageModel.fit({"a": ["one that it"], "b": ["two that it"], "c": ["six that it"]}, 100)
    monkeypatch.setattr(jobs, "learn_languages", lambda spark, base_dir: model)
    docs = spark.createDataFrame([(1, "That it."), (2, "12."), (3, "one")], "doc_id long, text string")
    assert language_id.predict_language(docs, model).where("doc_id = 1").first().score < 0.5
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, DATA).collect()} == {1, 3}


def test_near_duplicate_stage_needs_no_unique_ids(spark):
    rows = [(None, "a text found nowhere else"), (7, "one of two texts under an id"), (7, "snow melts slowly up there"),
            (None, "copied words"), (9, "copied words"), (8, "Copied  words"), (None, "said twice"), (None, "said twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, DATA).collect()
    assert sorted(map(tuple, found), key=str) == sorted([*rows[:3], rows[5], rows[6]], key=str)


def test_leak_stage_needs_no_unique_ids(spark):
    items = jobs.read_table(spark, DATA, "benchmark").where("size(split(text, ' ')) > 20")
    leak = items.orderBy("item_id").first().text
    docs = spark.createDataFrame([(None, leak), (None, "clean"), (7, leak), (7, "clean too")], "doc_id long, text string")
    assert {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, DATA).collect()} == {"clean", "clean too"}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_pipeline_stages_take_odd_and_empty_tables(spark, ragged_docs, no_docs, stage):
    stage(spark, ragged_docs, DATA).collect()
    assert stage(spark, no_docs, DATA).count() == 0
