"""The network's gradients, and held-out accuracy on made-up documents."""

from __future__ import annotations

import random

import numpy as np

from paybatch.llm import gru
from paybatch.llm.toxicity import PASSAGE, STRIDE, WINDOW, Model, Scorer, fit, highest_runs, score_column, window_starts


def test_gradients_match_differences():
    p = {k: v.astype(np.float64) for k, v in gru.new_parameters(3).items()}
    windows = [["an", "idle", "word"], ["word"], ["more", "words", "an", "an", "x"]]
    words, numbers, lengths = gru.number_windows(windows)
    labels = np.array([1.0, 0.0, 1.0])
    _, grads = gru.loss_gradients(p, words, numbers, lengths, labels)
    rng = np.random.default_rng(1)
    for name, value in p.items():
        places = [(words.rows[i], i % gru.INPUT) for i in range(6)] if name == "table" else [
            tuple(rng.integers(n) for n in value.shape) for _ in range(12)]
        for at in places:
            kept, ends = value[at], []
            for step in (1e-5, -1e-5):
                value[at] = kept + step
                ends.append(gru.loss_gradients(p, words, numbers, lengths, labels)[0])
            value[at] = kept
            assert abs((ends[0] - ends[1]) / 2e-5 - grads[name][at]) < 1e-5, name


def test_windows_overlap_and_cover():
    for n in (1, WINDOW, WINDOW + 1, 1000):
        starts = window_starts(n)
        covered = {i for s in starts for i in range(s, min(s + WINDOW, n))}
        assert covered == set(range(n)) and all(b - a == STRIDE for a, b in zip(starts, starts[1:]))


def test_highest_runs():
    rng = np.random.default_rng(5)
    counts = np.array([1, 2, PASSAGE, PASSAGE + 1, 40, 1])
    values = rng.normal(size=counts.sum())
    want = [max(np.mean(part[i:i + PASSAGE]) for i in range(max(len(part) - PASSAGE, 0) + 1))
            for part in np.split(values, np.cumsum(counts)[:-1])]
    assert np.allclose(highest_runs(values, counts, PASSAGE), want)


def test_scores_do_not_depend_on_neighbours():
    scorer = Scorer(Model(gru.new_parameters(1)))
    texts = ["one two", None, "", "many words " * 3000, "zeta " * 70, "one two"]
    together = scorer.scores(texts)
    alone = np.concatenate([Scorer(scorer.model).scores([t]) for t in texts])
    assert np.allclose(together, alone, atol=1e-5) and together[0] == together[5]


def test_held_out_documents(spark):
    # invented insults: spelling carries over from the training half to unseen words
    rng = random.Random(4)
    calm = ["w" + "".join(rng.choices("aeioulnrst", k=6)) for _ in range(500)]
    rude = ["grumf" + "".join(rng.choices("aeiou", k=3)) for _ in range(60)]
    rows = []
    for i in range(500):
        text = rng.choices(calm, k=rng.randrange(20, 300))
        if i % 4 == 0:
            text = [rng.choice(rude) if rng.random() < 0.05 else w for w in text] + [rng.choice(rude)]
        rows.append((i, " ".join(text), int(i % 4 == 0), "x"))
    docs = spark.createDataFrame(rows + [(900, None, 0, "x"), (901, "", 0, "x")], "doc_id long, text string, toxic int, score string")
    labels = docs.filter("doc_id % 3 != 0").select("doc_id", "toxic").unionByName(
        spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    model = fit(docs.drop("toxic"), labels, steps=150)
    got = {r.doc_id: r.score for r in docs.select(
        "doc_id", score_column(spark, docs["text"], model).alias("score")).collect()}
    assert len(got) == 502 and all(0 <= s <= 1 for s in got.values())
    held = [(got[i], toxic) for i, _, toxic, _ in rows if i % 3 == 0]
    assert np.mean([(s >= 0.5) == bool(t) for s, t in held]) > 0.93
    # a rude text keeps its verdict at the end of a very long calm one
    scorer = Scorer(model)
    calm_text = " ".join(rng.choices(calm, k=5000))
    rude_texts = [text for _, text, toxic, _ in rows if toxic and len(text.split()) > 150]
    buried = scorer.scores([f"{calm_text} {text}" for text in rude_texts])
    assert scorer.scores([calm_text])[0] < 0.5 and np.mean(buried >= 0.5) > 0.8
