"""The mixing model on texts whose cost is known, and phrases that recur in other texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from monsoon.llm import context_mixing, textbytes

SCHEMA = "doc_id bigint, text string"


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def test_texts_that_occur_twice_stand_apart(spark):
    rng = random.Random(5)
    letters = "etaoinshrdlu"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(120)) for _ in range(60)]
    # 60 to 69 repeat earlier texts; id 7 is not learned from, so its copy has only itself.
    docs = spark.createDataFrame(list(enumerate(texts + texts[:10])), SCHEMA)
    cost = {r.doc_id: r.bits_per_byte for r in context_mixing.score_texts(docs, F.col("doc_id") != 7).collect()}
    twice = [cost[i] for i in (*range(10), *range(60, 70)) if i != 67]
    once = [cost[i] for i in (*range(10, 60), 67)]
    assert max(twice) < 0.7 * min(once)


def test_letters_outside_ascii_are_predicted_from_those_before(spark):
    rng = random.Random(6)
    words = "погода дождь ветер солнце облако температура станция район месяц неделя утро вечер".split()
    docs = spark.createDataFrame([(i, sentence(rng, words, 300)) for i in range(80)], SCHEMA)
    scored = context_mixing.score_texts(docs, F.col("doc_id") < 70).where("doc_id >= 70").collect()
    assert len(scored) == 10 and max(r.bits_per_byte for r in scored) < 1


def test_phrases_cover_texts_and_none_begins_another():
    rng = random.Random(7)
    texts = [sentence(rng, ["a", "the", "Rain", "fell", "on", "é"], n).encode() for n in (0, 1, 2, 40, 400)] + [b" \n ", b"a  the "]
    data, starts = textbytes.joined(texts)
    first, last = textbytes.word_spans(data, textbytes.WHITESPACE)
    keys, begin = context_mixing.phrases(texts, starts, last, textbytes.span_hashes(data, first, last))
    raw = b"\0".join([*texts, b""])
    cut = [raw[a:b] for a, b in zip(begin, [*begin[1:], len(raw)])]
    assert b"".join(cut) == raw and set(starts[:-1]) <= set(begin)
    assert len(set(cut)) == len(set(keys.tolist())) == len(set(zip(cut, keys.tolist())))
    assert not any(a != b and b.startswith(a) for a in set(cut) for b in set(cut))


def test_weights_are_refined_within_short_texts():
    keys = context_mixing.grams([b"the rain fell on the plain and the wind rose over the hill " * 20])
    model = context_mixing.MixingModel(context_mixing.Coded.of_grams(keys).cells(np.ones(len(keys))))
    text = b"the rain fell on the plain and the wind rose over the hill " * 10
    coded = context_mixing.Coded([text])
    costs = model.costs(coded)[coded.starts[0] :]
    assert costs[531:590].sum() < costs[59:118].sum()
    assert np.isclose(model.run([text])[0], -costs.sum(), rtol=1e-5)


def test_every_training_text_sets_the_shared_weights(spark):
    rng = random.Random(8)
    texts = [sentence(rng, ["rain", "wind", "sun", "cloud", "Nebel", "über"], rng.randint(0, 60)).encode() for _ in range(300)]
    texts.append(sentence(rng, ["rain", "hail"], 4000).encode())

    def weights(taught):
        keys, seen = np.unique(np.concatenate([context_mixing.grams([t]) for t in taught]), return_counts=True)
        assert seen.sum() == sum(len(t) + 1 for t in taught)
        rows = spark.createDataFrame(list(zip(keys.tolist(), seen.tolist())), "key bigint, seen bigint")
        return context_mixing.fit_model(rows).weights

    whole = weights(texts)
    assert np.abs(whole - 0.4).max() > 0.05 and np.isfinite(whole).all()
    assert not np.allclose(whole, weights(texts[:-1]), atol=1e-4)
