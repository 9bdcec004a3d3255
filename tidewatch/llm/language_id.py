"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent units read each word, one from either end. Their states
give every byte position a probability for each language, and the mean over all
positions of a text is the text's own. Words are read apart from each other, so
the network runs once for each distinct word that a worker meets. It is trained
on the driver, by backpropagation through time, on a bounded sample.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.pieces import PieceStore
from tidewatch.llm.words import LOWER, NOT_SPACE, text_runs

UNDETERMINED = "und"
HIDDEN = 12
# Longer words are read in parts of this many bytes.
MAX_STEPS = 24
DOCUMENTS_PER_LANGUAGE = 300
WORDS_PER_DOCUMENT = 80
EPOCHS = 4
ROWS = 2048

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _new_weights(languages: int, rng: np.random.Generator) -> Weights:
    weights = {"out": rng.normal(0, 0.1, (2 * HIDDEN, languages)), "bias": np.zeros(languages)}
    for side in "fb":
        weights |= {
            side + "in": rng.normal(0, 0.3, (256, 3 * HIDDEN)),  # what a byte adds to the gates and the candidate
            side + "gates": rng.normal(0, 0.3, (HIDDEN, 2 * HIDDEN)), side + "state": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
        }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _read(w: Weights, side: str, codes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """States after each step of one unit over rows of equal length: (state before, update, reset, candidate, state)."""
    state = np.zeros((len(codes), HIDDEN), np.float32)
    steps = []
    for column in codes.T if side == "f" else codes.T[::-1]:
        given = w[side + "in"][column]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + state @ w[side + "gates"])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = np.tanh(given[:, 2 * HIDDEN :] + (reset * state) @ w[side + "state"])
        new = candidate + update * (state - candidate)
        steps.append((state, update, reset, candidate, new))
        state = new
    return steps


def position_probabilities(w: Weights, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Probability of each language at each position (rows x steps x languages), with what training needs."""
    forward, backward = _read(w, "f", codes), _read(w, "b", codes)
    states = np.concatenate([np.stack([s[4] for s in forward], 1), np.stack([s[4] for s in backward[::-1]], 1)], 2)
    score = states @ w["out"] + w["bias"]
    score = np.exp(score - score.max(axis=2, keepdims=True))
    return score / score.sum(axis=2, keepdims=True), states, forward, backward


def gradients(w: Weights, codes: np.ndarray, language: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
    probability, states, forward, backward = position_probabilities(w, codes)
    rows, steps = codes.shape
    loss = -np.log(probability[np.arange(rows), :, language] + 1e-9).mean()
    wrong = probability.copy()
    wrong[np.arange(rows), :, language] -= 1
    wrong /= rows * steps
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["out"], grad["bias"] = np.tensordot(states, wrong, ((0, 1), (0, 1))), wrong.sum(axis=(0, 1))
    into = wrong @ w["out"].T
    for side, done in (("f", forward), ("b", backward)):
        own = into[:, :, :HIDDEN] if side == "f" else into[:, ::-1, HIDDEN:]
        columns = codes.T if side == "f" else codes.T[::-1]
        later = np.zeros((rows, HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            before, update, reset, candidate, _ = done[t]
            d = own[:, t] + later
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_update = d * (before - candidate) * update * (1 - update)
            d_masked = d_candidate @ w[side + "state"].T
            d_reset = d_masked * before * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], 1)
            grad[side + "gates"] += before.T @ d_gates
            grad[side + "state"] += (reset * before).T @ d_candidate
            one_hot = np.zeros((rows, 256), np.float32)
            one_hot[np.arange(rows), columns[t]] = 1
            grad[side + "in"] += one_hot.T @ np.concatenate([d_gates, d_candidate], 1)
            later = d * update + d_masked * reset + d_gates @ w[side + "gates"].T
    return float(loss), grad


def train(words: list[bytes], language: np.ndarray, languages: int, epochs: int = EPOCHS, seed: int = 5) -> Weights:
    """Fit the network with Adam on words and the number of each one's language."""
    rng = np.random.default_rng(seed)
    w = _new_weights(languages, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    size = np.array([len(x) for x in words])
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(words))
        order = order[np.argsort(size[order], kind="stable")]
        cuts = np.flatnonzero(np.diff(size[order])) + 1
        batches = [part[i : i + 256] for part in np.split(order, cuts) for i in range(0, len(part), 256)]
        for number in rng.permutation(len(batches)):
            rows = batches[number]
            codes = LOWER[np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), -1)]
            _, grad = gradients(w, codes, language[rows])
            step += 1
            rate = 0.01 * (1 - epoch / (epochs + 1))
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                w[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w


class LanguageModel:
    """A trained network with the names of its languages."""

    def __init__(self, languages: list[str], weights: Weights):
        self.languages, self.weights = languages, weights
        self.store = PieceStore(np.float32)

    def _word_sums(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Sum of the probabilities of all positions of each word."""
        parts = -(-length // MAX_STEPS)
        word = np.repeat(np.arange(len(start)), parts)
        offset = (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * MAX_STEPS
        begin, size = start[word] + offset, np.minimum(length[word] - offset, MAX_STEPS)
        sums = np.zeros((len(start), len(self.languages)), np.float32)
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            for i in range(0, len(rows), ROWS):
                part = rows[i : i + ROWS]
                codes = LOWER[data[begin[part][:, None] + np.arange(n)]]
                np.add.at(sums, word[part], position_probabilities(self.weights, codes)[0].sum(axis=1))
        return sums

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of each text; UNDETERMINED and 0 for a text that is null or has no letter."""
        names, scores = [], [np.zeros(0)]
        count = len(self.languages)
        for _, run in text_runs(texts):
            start, end, first = run.spans(NOT_SPACE)

            def make(at: np.ndarray, run=run, start=start, end=end) -> tuple[np.ndarray, np.ndarray]:
                return np.full(len(at), count), self._word_sums(run.data, start[at], end[at] - start[at]).ravel()

            _, sums = self.store.values(run.keys(start, end, lower=True), make)
            total = np.concatenate([np.zeros((1, count)), np.cumsum(sums.reshape(-1, count), axis=0, dtype=np.float64)])
            total = np.diff(total[first], axis=0)
            letters = np.diff(np.append(0, np.cumsum(_ASCII_LETTER[run.data]))[run.bounds]) > 0
            for i in np.flatnonzero(~letters):
                letters[i] = any(c.isalpha() for c in run.text(run.bounds[i], run.bounds[i + 1]))
            best = total.argmax(axis=1)
            share = total[np.arange(len(run)), best] / np.maximum(total.sum(axis=1), 1e-9)
            names += [self.languages[b] if known else UNDETERMINED for b, known in zip(best, letters, strict=True)]
            scores.append(np.where(letters, np.clip(share, 0, 1), 0.0))
        return names, np.concatenate(scores)


_ASCII_LETTER = np.isin(LOWER, np.arange(ord("a"), ord("z") + 1))


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
                       words_per_document: int = WORDS_PER_DOCUMENT) -> LanguageModel | None:
    """Train on at most `documents_per_language` documents of each language and `words_per_document` words of each.

    The sample depends on the IDs alone. Rows without text or language are left out; None if no row is left.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    by_hash = Window.partitionBy("_lang").orderBy(F.xxhash64("_id", F.lit(1)), "_id")
    chosen = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).withColumn(
        "_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= documents_per_language).select("_id", "_lang")
    words = F.slice(F.shuffle(F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda x: x != ""), 11), 1, words_per_document)
    rows = known.join(F.broadcast(chosen), (F.col(id_col) == F.col("_id")) & (F.col(lang_col) == F.col("_lang"))).select(
        F.col("_id"), "_lang", words.alias("_words")).orderBy("_id").collect()
    languages = sorted({r["_lang"] for r in rows})
    pairs = [(w.encode()[:MAX_STEPS], languages.index(r["_lang"])) for r in rows for w in r["_words"]]
    if not pairs:
        return None
    return LanguageModel(languages, train([w for w, _ in pairs], np.array([n for _, n in pairs]), len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """Column of (lang_pred, score) for the whole texts of `docs`."""
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))
    ready: list[LanguageModel] = []

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        np.seterr(over="ignore")
        if not ready:
            ready.append(LanguageModel(*shared.value))
        names, scores = ready[0].predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # a filter on the result would otherwise run the network a second time
    return predict.asNondeterministic()(docs[text_col])
