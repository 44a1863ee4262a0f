"""Likelihood of texts against direct counting, and the attention model; all texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeolis.llm import attention, jobs, scoring


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.SUBWORD_RANKS)


def _counted(texts: list[str | None], learns: list[bool]) -> list[tuple[int, int, int, float]]:
    """Tokens, known tokens, tokens learned from and score of every text, straight from the definition."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda t: [w for w in (t or "").translate(lower).replace("\n", " ").replace("\t", " ").split(" ") if w] + [None]
    counts = Counter(w for t, learn in zip(texts, learns) if learn for w in split(t))
    n, v = counts.total(), len(counts)
    return [(len(split(t)), sum(counts[w] > 0 for w in split(t)), n,
             sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in split(t))) for t in texts]


@pytest.mark.parametrize("common", [1 << 18, 20, 1])
def test_base_score_equals_counting(spark, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON", common)  # all, some or hardly any words are looked up in the tasks
    texts = [None, "", " \n\t ", "Word", "İstanbul ÀÉ word", "x" * 5000 + " word", "only here here", "  word　word",
             *[f"the word {i % 7} and the other {i} word " * (i % 5) for i in range(60)], "long " * 30_000]
    learns = [i % 4 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(zip(texts, learns))], "doc_id long, text string, row boolean")
    rows = {r.doc_id: r for r in scoring.score_texts(docs.repartition(3), F.col("row"), _ranks()).collect()}
    for i, (n, known, total, base) in enumerate(_counted(texts, learns)):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (n, known, total)
        assert rows[i].base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < rows[i].score < 0


def test_odd_and_empty_tables(spark, ragged_docs, no_docs):
    assert scoring.score_texts(no_docs, F.lit(True), _ranks()).collect() == []
    rows = scoring.score_texts(ragged_docs, F.col("doc_id") > 3, _ranks()).collect()
    assert len(rows) == ragged_docs.count()
    nothing = scoring.score_texts(ragged_docs, F.lit(False), _ranks()).collect()
    assert {(r.train_tokens, r.n_known) for r in nothing} == {(0, 0)}


def _speech(n: int, seed: int) -> list[np.ndarray]:
    """Texts that keep coming back to a few phrases of their own."""
    rng = random.Random(seed)
    made = []
    for _ in range(n):
        phrases = [[rng.randrange(400) for _ in range(4)] for _ in range(3)]
        made.append(np.array([w for _ in range(25) for w in rng.choice(phrases)], np.uint16))
    return made


def test_training_helps_on_texts_not_seen():
    share = np.full(400, 1 / 400, np.float32)
    start, unseen = attention.Parameters.initial(), _speech(40, 1)

    def samples():
        for at in range(20):
            laid, owner = attention.laid_out(_speech(40, 100 + at))
            yield laid, np.flatnonzero(owner >= 0)

    model, seen = attention.trained(start, share, samples())
    tokens = sum(map(len, unseen))
    before, after = (attention.scores(m, share, unseen).sum() / tokens for m in (start, model))
    assert seen == 20 * 40 * 100 and after > before + 0.2 > -math.log10(400) + 0.2


def test_chances_add_up_to_one_and_look_back_only():
    rng = np.random.default_rng(2)
    text, model = rng.integers(0, 50, 90).astype(np.uint16), attention.Parameters.initial()
    model.itself[:] = rng.normal(0, 1, model.itself.shape)
    share = rng.dirichlet(np.ones(50)).astype(np.float32)
    score = lambda ids: attention.scores(model, share, [np.array(ids, np.uint16)])[0]
    for at in (0, 1, 31, 32, 70):
        given = score(text[:at]) if at else 0.0
        assert sum(10 ** (score([*text[:at], w]) - given) for w in range(50)) == pytest.approx(1, abs=1e-4)
    assert attention.scores(model, share, [text, text[:5], text]) == pytest.approx([score(text), score(text[:5]), score(text)])


def test_gradient_equals_small_differences():
    text, model = np.random.default_rng(4).integers(0, 30, 100).astype(np.uint16), attention.Parameters.initial()
    laid, owner = attention.laid_out([text])
    share, blocks = np.full(30, 1 / 30, np.float32), np.flatnonzero(owner >= 0)
    chance = lambda flat: attention.Windows(attention.Parameters.from_flat(flat), share, laid, blocks).log10().sum() * math.log(10)
    flat, slope = model.flat(), attention.Windows(model, share, laid, blocks).gradient().flat()
    for at in np.argsort(-np.abs(slope))[[0, 5, 50, 200]]:
        step = np.zeros_like(flat)
        step[at] = 0.01
        assert (chance(flat + step) - chance(flat - step)) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=0.01)


def test_held_out_documents_are_scored_by_others(spark, small_dir):
    rows = jobs.text_likelihood(spark, small_dir).collect()
    held, learned = ([r for r in rows if r.held_out is x] for x in (True, False))
    assert len(held) > 0 and {r.train_tokens for r in rows} == {sum(r.n_tokens for r in learned)}
    assert all(r.n_known == r.n_tokens for r in learned)


def test_every_block_is_learned_from(spark):
    text = np.array([1, 2, 3, 1, 2, 3, 1, 2, 3], "<u2").tobytes()
    encoded = spark.createDataFrame([(True, bytearray(text))], "learns boolean, ids binary")
    model, _ = scoring.train(encoded, 10)  # a single block, whichever round it falls to
    assert not np.array_equal(model.flat(), attention.Parameters.initial().flat())
