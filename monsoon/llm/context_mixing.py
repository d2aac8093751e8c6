"""Log-probabilities of texts under a bitwise context-mixing model learned from a corpus.

Short contexts soon say all they can, so their tables have a fixed size and go to every task. What
more text keeps teaching is which phrases recur: each phrase of the corpus is counted in a keyed
table without a bound, which is joined. A phrase's probability is the even mixture of its share of
all phrases and what the mixing model gives its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.llm.textbytes import WHITESPACE, joined, slices, span_hashes, word_spans
from monsoon.session import checkpoint_root

# The 31 commonest bytes of lower-case European text have codes of their own of five bits. Code 31
# announces any other byte, which follows in eight bits; it also stands before a text's start.
_COMMON = b"abcdefghijklmnopqrstuvwxyz \n.,\xc3"
_CODES = np.full(256, 31, dtype=np.uint8)
_CODES[list(_COMMON)] = np.arange(31)

#: Each bit is predicted from hashes of the last two bytes, the last three and the last five.
ORDERS = (2, 3, 5)
#: Bits of a context's hash before a common byte and before another one, and bits of these.
_CONTEXT_BITS, _RARE_BITS = 15, 12
_HALF = 1 << 20
_REACH = max(ORDERS)
#: A text's weights are refined after so many bytes, then each time its length has doubled, and at
#: the latest after ``LONGEST_BLOCK`` more.
FIRST_BLOCK = 64
LONGEST_BLOCK = 1 << 14
RATE = 0.3
#: Bound on the log-odds of a bit.
MOST_ODDS = 16
#: Counts at which the trust in the longest context rises.
TRUST = (1, 3, 10, 40, 200, 2000)
#: Newton steps by which the shared weights are fitted.
STEPS = 5
#: Bytes whose grams a task counts at a time.
_HELD = 1 << 23
#: Most tasks that sum up gram counts; each sends figures of a fixed size.
_SUMMING = 16
#: Most tokens whose counts go to every task; the rest are joined.
FREQUENT = 1 << 18
#: A phrase ends after one word in so many, told by the word's hash.
PHRASE_WORDS = 8
# Kinds of counted keys; a document's own row has a kind that is never counted.
_TOKEN, _GRAM, _PHRASE, _DOCUMENT = range(4)


class Coded:
    """Texts as codes with, for each byte, hashes of the bytes before it."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(b"\0" * _REACH + t + b"\0" for t in texts), dtype=np.uint8)
        self.lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths + _REACH) - self.lengths
        self.data, self.codes = data, _CODES[data]
        wide = data.astype(np.uint64)
        self.contexts = []
        for order in ORDERS:
            context = np.zeros(len(data), dtype=np.uint64)
            for back in range(1, order + 1):
                context[back:] += wide[:-back] << np.uint64(8 * (back - 1))
            self.contexts.append(_context_hash(context))

    @classmethod
    def of_grams(cls, keys: np.ndarray) -> Coded:
        """Single bytes with those before them, as ``grams`` gives them."""
        coded = cls.__new__(cls)
        coded.data = (keys & np.uint64(255)).astype(np.uint8)
        coded.codes = _CODES[coded.data]
        before = keys >> np.uint64(8)
        coded.contexts = [_context_hash(before & np.uint64((1 << 8 * order) - 1)) for order in ORDERS]
        return coded

    def block(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts longer than ``low`` bytes, and where their bytes from ``low`` to ``high`` are.

        Those that go on after ``high`` come first.
        """
        texts = np.flatnonzero(self.lengths > low)
        texts = texts[np.argsort(self.lengths[texts] <= high, kind="stable")]
        sizes = np.minimum(self.lengths[texts], high) - low
        first = np.cumsum(sizes) - sizes
        places = np.arange(int(sizes.sum())) + np.repeat(self.starts[texts] + low - first, sizes)
        return texts, places

    def bits(self, places: np.ndarray) -> Iterator[tuple[int, np.ndarray | None, np.ndarray, list[np.ndarray]]]:
        """Each bit plane at these places: its number, which places have such a bit (None: all), the bits, and a slot for each order."""
        codes = self.codes[places].astype(np.int64)
        contexts = [c[places] for c in self.contexts]
        for plane in range(5):
            node = (1 << plane) | (codes >> (5 - plane))
            yield plane, None, (codes >> (4 - plane)) & 1, [(c << 5) + node for c in contexts]
        rare = np.flatnonzero(codes == 31)
        values = self.data[places[rare]].astype(np.int64)
        before = [_HALF + (self.rare(c[rare]) << 8) for c in contexts]
        for plane in range(8):
            node = (1 << plane) | (values >> (8 - plane))
            yield 5 + plane, rare, (values >> (7 - plane)) & 1, [c + node for c in before]

    @staticmethod
    def rare(context: np.ndarray) -> np.ndarray:
        return (context * 0x9E37 >> 5) & ((1 << _RARE_BITS) - 1)

    def cells(self, seen: np.ndarray) -> np.ndarray:
        """For each order, how often each code followed each context, and each other byte as well, if place i counts ``seen[i]`` times."""
        codes = self.codes.astype(np.int64)
        rare = np.flatnonzero(codes == 31)
        times = np.concatenate([seen, seen[rare]])
        slots = [np.concatenate([(c << 5) + codes, _HALF + (self.rare(c[rare]) << 8) + self.data[rare]]) for c in self.contexts]
        return np.stack([np.bincount(slot, times, minlength=2 * _HALF) for slot in slots])


def _context_hash(context: np.ndarray) -> np.ndarray:
    return (context * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _CONTEXT_BITS)).astype(np.int64)


def grams(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts and of their ends with the bytes before it, the latest lowest, as one number."""
    data = np.frombuffer(b"".join(b"\0" * _REACH + t + b"\0" for t in texts), dtype=np.uint8).astype(np.uint64)
    keys = data.copy()
    for back in range(1, _REACH + 1):
        keys[back:] |= data[:-back] << np.uint64(8 * back)
    inside = np.ones(len(data), dtype=bool)
    sizes = np.array([len(t) + 1 + _REACH for t in texts], dtype=np.int64)
    inside[np.add.outer(np.cumsum(sizes) - sizes, np.arange(_REACH)).ravel()] = False
    return keys[inside]


def _log_odds(cells: np.ndarray, bits: int, without: int | None = None) -> np.ndarray:
    """Log-odds of a 1 at each node of the binary trees over the ``2**bits`` codes of every context.

    ``without`` is a bit of which each node forgets one occurrence.
    """
    cells = cells.reshape(-1, 1 << bits)
    odds = np.zeros(cells.shape, dtype=np.float32)
    for plane in range(bits):
        sides = cells.reshape(len(cells), 1 << plane, 2, -1).sum(axis=3) + 0.4
        if without is not None:
            sides[:, :, without] = np.maximum(sides[:, :, without] - 1, 0.4)
        odds[:, 1 << plane : 2 << plane] = np.log(sides[:, :, 1] / sides[:, :, 0])
    return np.clip(odds, -8, 8).ravel()


def _tables(cells: np.ndarray, without: int | None = None) -> np.ndarray:
    return np.stack([np.concatenate([_log_odds(c[:_HALF], 5, without), _log_odds(c[_HALF:], 8, without)]) for c in cells])


def _trust(cells: np.ndarray, without: int = 0) -> np.ndarray:
    return np.searchsorted(TRUST, cells[-1][:_HALF].reshape(-1, 32).sum(axis=1) - without, side="right")


class MixingModel:
    """For each context, a table of log-odds by slot; and the weights that combine them.

    The log-odds of a bit are the sum of the contexts' log-odds, each times a weight. The gate for
    the weights is the bit plane and how often the longest context was seen in training. As a text goes
    on, a correction of its own to the weights follows the slope of its code length.
    """

    def __init__(self, cells: np.ndarray):
        self.odds = _tables(cells)
        self.trust = _trust(cells)
        self.weights = np.full((13, len(ORDERS), len(TRUST) + 1), 0.4, dtype=np.float32)

    def run(self, texts: list[bytes]) -> np.ndarray:
        """Natural log-probability of each text with its end."""
        coded = Coded(texts)
        return -np.add.reduceat(self.costs(coded), coded.starts, dtype=np.float64)

    def costs(self, coded: Coded) -> np.ndarray:
        """What each byte costs in nats, at its place in ``coded.data``."""
        own = np.zeros((len(coded.lengths), 13, len(ORDERS)), dtype=np.float32)
        total = np.zeros(len(coded.data), dtype=np.float32)
        low, high = 0, FIRST_BLOCK
        while low < coded.lengths.max(initial=0):
            active, places = coded.block(low, high)
            sizes = np.minimum(coded.lengths[active], high) - low
            going_on = int((coded.lengths[active] > high).sum())
            whole = (active, np.cumsum(sizes) - sizes, sizes)
            owner = np.repeat(np.arange(len(active)), sizes)
            trust = np.take(self.trust, coded.contexts[-1][places])
            # One over the probability of the common codes' bits; a bit's odds are bounded, so it fits.
            inverse = np.ones(len(places), dtype=np.float32)
            cost = np.zeros(len(places), dtype=np.float32)
            for plane, at, bits, slots in coded.bits(places):
                gate = trust
                if at is None:
                    members, first, counts = whole
                elif len(at):
                    owners = owner[at]
                    first = np.flatnonzero(np.diff(owners, prepend=-1))
                    texts_with, counts = owners[first], np.diff(first, append=len(at))
                    members, gate = active[texts_with], trust[at]
                else:
                    break
                inputs = [np.take(table, slot) for table, slot in zip(self.odds, slots, strict=True)]
                odds = np.zeros(len(bits), dtype=np.float32)
                for k, x in enumerate(inputs):
                    weight = np.take(self.weights[plane, k], gate)
                    if low:
                        weight += np.repeat(own[members, plane, k], counts)
                    weight *= x
                    odds += weight
                sign = 1 - 2 * bits.astype(np.float32)
                wrong = np.exp(np.clip(odds * sign, -MOST_ODDS, MOST_ODDS))
                either = 1 + wrong
                if at is None:
                    inverse *= either
                else:
                    cost[at] += np.log(either)
                # Texts that end in this block need no new weights.
                m = going_on if at is None else int(np.searchsorted(texts_with, going_on))
                upto = int(counts[:m].sum())
                if m:
                    wrong = wrong[:upto] / either[:upto] * sign[:upto]
                    for k, x in enumerate(inputs):
                        slope = np.add.reduceat(wrong * x[:upto], first[:m])
                        own[members[:m], plane, k] -= RATE * slope / (counts[:m] + 1000)
            total[places] = cost + np.log(inverse)
            low, high = high, high + min(high, LONGEST_BLOCK)
        return total


class WeightSlopes:
    """Slopes and curvatures of the training texts' code length by the shared weights.

    A byte is predicted from tables that lack this one occurrence of it, so contexts seen once earn no trust.
    """

    def __init__(self, cells: np.ndarray):
        self.odds = [_tables(cells, bit) for bit in (0, 1)]
        self.trust = _trust(cells, 1)

    def sums(self, weights: np.ndarray, keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """By bit plane and gate: a slope for each weight, then a curvature for each pair of weights."""
        n, gates = len(ORDERS), len(TRUST) + 1
        found = np.zeros((len(weights), n + n * n, gates))
        coded = Coded.of_grams(keys)
        trust = self.trust[coded.contexts[-1]]
        for plane, at, bits, slots in coded.bits(np.arange(len(keys))):
            gate, times = (trust, seen) if at is None else (trust[at], seen[at])
            inputs = [np.where(bits, one[slot], zero[slot]) for zero, one, slot in zip(*self.odds, slots, strict=True)]
            odds = sum(weights[plane, k][gate] * x for k, x in enumerate(inputs))
            sign = 1 - 2 * bits
            wrong = 1 / (1 + np.exp(np.clip(-odds * sign, -MOST_ODDS, MOST_ODDS)))
            slope, curve = times * sign * wrong, times * wrong * (1 - wrong)
            for k, x in enumerate(inputs):
                found[plane, k] += np.bincount(gate, slope * x, minlength=gates)
                for j in range(k + 1):
                    found[plane, n + n * k + j] += np.bincount(gate, curve * x * inputs[j], minlength=gates)
        for k in range(n):
            for j in range(k):
                found[:, n + n * j + k] = found[:, n + n * k + j]
        return found


def newton_step(found: np.ndarray) -> np.ndarray:
    """How much less each weight should be, from ``WeightSlopes.sums`` over all texts. Few bytes move a weight little."""
    n = len(ORDERS)
    by_gate = np.moveaxis(found, 1, 2)
    curves = by_gate[..., n:].reshape(*by_gate.shape[:2], n, n) + np.eye(n)
    steps = np.linalg.solve(curves, by_gate[..., :n, None])[..., 0]
    return np.moveaxis(np.clip(steps, -0.5, 0.5), 2, 1).astype(np.float32)


def phrases(texts: list[bytes], starts: np.ndarray, last: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into phrases: each one's hash, and its first byte where texts are joined with one byte between.

    ``last`` and ``words`` are the words' ends and hashes. A phrase ends with the byte after a word that
    ends phrases, or with its text's end, so no phrase is the beginning of another one.
    """
    data = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)
    ends = np.union1d(last[words % np.uint64(PHRASE_WORDS) == 0] + 1, starts[1:])
    first = np.concatenate([[0], ends[:-1]])
    return span_hashes(data, first, ends), first


def _gathered(training: DataFrame) -> DataFrame:
    """``kind, key, seen``: how often each token, each byte with those before it and each phrase occurs."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {_TOKEN: [], _PHRASE: []}
        held_grams: dict[int, list[np.ndarray]] = {_GRAM: []}
        waiting = waiting_grams = 0
        for _, texts in slices(batches, "text"):
            data, starts = joined(texts)
            first, last = word_spans(data, WHITESPACE)
            words = span_hashes(data, first, last)
            held[_TOKEN].append(words)
            held[_PHRASE].append(phrases(texts, starts, last, words)[0])
            waiting += len(words) + len(texts)
            if waiting > 1 << 21:
                yield from _key_counts(held)
                waiting = 0
            held_grams[_GRAM].append(grams(texts))
            waiting_grams += len(data)
            if waiting_grams > _HELD:
                yield from _key_counts(held_grams)
                waiting_grams = 0
        yield from _key_counts(held)
        yield from _key_counts(held_grams)

    return training.mapInArrow(gather, "kind int, key bigint, seen bigint").groupBy("kind", "key").agg(F.sum("seen").alias("seen"))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()


def fit_model(counted: DataFrame) -> MixingModel:
    """The model that ``key, seen`` teaches: how often each of all ``grams`` occurs in the training texts."""
    counted = counted.coalesce(_SUMMING)

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ORDERS), 2 * _HALF))
        for batch in batches:
            keys, seen = _arrays(batch)
            total += Coded.of_grams(keys).cells(seen)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.flat[used].astype(np.int64))], names=["key", "seen"])

    rows = counted.mapInArrow(cells, "key bigint, seen bigint").groupBy("key").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros((len(ORDERS), 2 * _HALF), dtype=np.float32)
    seen.flat[rows["key"].to_numpy()] = rows["seen"].to_numpy()
    del rows
    model = MixingModel(seen)
    shared = counted.sparkSession.sparkContext.broadcast(WeightSlopes(seen))
    for _ in range(STEPS):
        weights = model.weights

        def slopes(batches: Iterable[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                total = total + shared.value.sums(weights, *_arrays(batch))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

        found = [np.frombuffer(r.sums) for r in counted.mapInArrow(slopes, "sums binary").collect()]
        if found:
            model.weights = weights - newton_step(sum(found).reshape(len(weights), -1, len(TRUST) + 1))
    shared.destroy()
    return model


def _key_counts(held: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Count the hashes held for each kind, and let go of them."""
    for kind, hashes in held.items():
        if hashes:
            keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield _counts(kind, keys.view(np.int64), counts)
            hashes.clear()


def _counts(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(np.full(len(columns[0]), kind, np.int32)), *(pa.array(c.astype(np.int64)) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, names=["kind", "key", "seen"])


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with what the rows that satisfy ``training`` teach.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    ``base_score`` is the log10 probability under add-one token frequencies: tokens are words
    between ASCII white space, A-Z lower-cased, and one end. ``score`` is that of the whole text
    under the mixing model and the phrases of all *other* training texts, so a text that occurs once
    gains nothing from its own phrases. Null texts are empty: one end and nothing more. Ids
    should be unique; rows that share an id are summed, rows without one form a single document.

    Every byte of every training text counts in the context tables and in the weights that mix
    them. These and the counts of up to ``FREQUENT`` tokens go to every task; the counts of all
    other tokens and of phrases are joined.
    """
    checkpoint_root(docs.sparkSession)
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), training.alias("training"))
    taught = kept.where("training")
    counts = _gathered(taught.select("text")).checkpoint()
    model = fit_model(counts.where(F.col("kind") == _GRAM).select("key", "seen"))

    tokens = counts.where(F.col("kind") == _TOKEN)
    n_phrases = counts.where(F.col("kind") == _PHRASE).agg(F.sum("seen")).first()[0] or 0
    steps = tokens.groupBy(F.floor(F.log2("seen") * 4).alias("step")).agg(F.count("*").alias("n"), F.min("seen").alias("least"), F.sum("seen").alias("seen")).orderBy(F.desc("step")).collect()
    n_training = taught.count()
    distinct = sum(r["n"] for r in steps) + (n_training > 0)
    train_tokens = sum(r["seen"] for r in steps) + n_training
    least, room = 1 << 62, FREQUENT
    for r in steps:
        room -= r["n"]
        if room < 0:
            break
        least = r["least"]
    common = tokens.where(F.col("seen") >= least).select("key", "seen").toArrow().sort_by("key")
    known, logs = common["key"].to_numpy(), np.log10(common["seen"].to_numpy() + 1.0)
    shared = docs.sparkSession.sparkContext.broadcast((model, known, logs))
    end = float(np.log10(n_training + 1.0))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, logs = shared.value
        for rows, texts in slices(batches, "text"):
            ids = rows.column(0)
            data, starts = joined(texts)
            first, last = word_spans(data, WHITESPACE)
            words = span_hashes(data, first, last).view(np.int64)
            owner = np.searchsorted(starts, first, side="right") - 1
            at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
            found = known[at] == words if len(known) else np.zeros(len(words), bool)
            n = len(texts)
            n_words, n_found = np.bincount(owner, minlength=n), np.bincount(owner[found], minlength=n)
            log_sum = np.bincount(owner[found], logs[at[found]], minlength=n) + end
            yield _rows(ids, np.arange(n), _DOCUMENT, None, n_words + 1, n_found + (n_training > 0), log_sum, np.array([len(t) for t in texts]))
            (rare, of), _, n_rare = _repeats(words[~found], owner[~found])
            yield _rows(ids, of, _TOKEN, rare, n_rare, 0, 0, 0)
            keys, begin = phrases(texts, starts, last, words.view(np.uint64))
            of = np.searchsorted(starts, begin, side="right") - 1
            coded = Coded(texts)
            costs = np.add.reduceat(model.costs(coded), begin - starts[of] + coded.starts[of], dtype=np.float64)
            (keys, of), which, n_same = _repeats(keys.view(np.int64), of)
            taught = rows.column(2).to_numpy(zero_copy_only=False).astype(np.int64)[of]
            yield _rows(ids, of, _PHRASE, keys, n_same, n_same * taught, -np.bincount(which, costs, minlength=len(keys)), 0)

    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, kind int, key bigint, n bigint, known bigint, logs double, size bigint"
    parts = kept.withColumn("training", F.coalesce("training", F.lit(False))).mapInArrow(score, schema)
    # A document's own row looks nothing up; the key only spreads such rows over the tasks.
    parts = parts.withColumn("key", F.coalesce("key", F.xxhash64("doc_id")))
    rest = counts.where((F.col("kind") == _PHRASE) | ((F.col("kind") == _TOKEN) & (F.col("seen") < least)))
    kind, n, seen = F.col("kind"), F.col("n"), F.coalesce("seen", F.lit(0))
    by_bytes = F.col("logs") / n
    elsewhere = seen - F.col("known")
    by_phrase = F.when(elsewhere > 0, F.ln(elsewhere / F.lit(float(max(n_phrases, 1)))))
    likelier, other = F.greatest(by_bytes, by_phrase), F.least(by_bytes, by_phrase)
    mixture = F.when(by_phrase.isNull(), by_bytes).otherwise(likelier + F.log1p(F.exp(other - likelier))) - F.lit(float(np.log(2)))
    summed = parts.join(rest, ["kind", "key"], "left").groupBy("doc_id").agg(
        F.sum(F.when(kind == _DOCUMENT, n)).alias("n_tokens"),
        F.sum(F.when(kind == _DOCUMENT, F.col("known")).when((kind == _TOKEN) & (seen > 0), n)).alias("n_known"),
        F.sum(F.when(kind == _DOCUMENT, F.col("logs")).when(kind == _TOKEN, n * F.log10(seen + 1))).alias("logs"),
        F.sum(F.when(kind == _PHRASE, n * mixture)).alias("mixed"),
        F.sum("size").alias("size"),
    )
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(train_tokens + distinct + 1.0)))).alias("base_score"),
        (F.col("mixed") / F.lit(float(np.log(10)))).alias("score"),
        (-F.col("mixed") / F.lit(float(np.log(2))) / F.greatest("size", F.lit(1))).alias("bits_per_byte"),
    )


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """The distinct pairs of key and owner, which of them each row is, and how often each occurs."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return (keys[new], owner[new]), which, np.bincount(which, minlength=int(new.sum()))


def _rows(ids: pa.Array, row: np.ndarray, kind: int, key: np.ndarray | None, n, known, logs, size) -> pa.RecordBatch:
    """Rows of a document's own figures (no key), or of its tokens or phrases to be looked up."""
    count = len(row)
    arrays = [
        ids.take(pa.array(row)),
        pa.array(np.full(count, kind, dtype=np.int32)),
        pa.nulls(count, pa.int64()) if key is None else pa.array(key),
        *(pa.array(np.broadcast_to(np.asarray(x, dtype=t), count)) for x, t in ((n, np.int64), (known, np.int64), (logs, np.float64), (size, np.int64))),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "kind", "key", "n", "known", "logs", "size"])
