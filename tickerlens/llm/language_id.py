"""Language of each text from a linear-chain conditional random field over its words.

Every word gets a score per language from its beginnings and endings, its
three-byte pieces and, for words seen in training, the word itself. Learned
transitions say how readily neighbouring words change language, so a short or
shared word takes the language around it, and text that switches language is
labelled run by run. Forward and backward sums over the whole text give each
word's chance of each language.

The model is fitted on a bounded sample of passages; runs of different
languages are joined so that it sees switches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.stage import tidy
from tickerlens.llm.words import Chunk, chunks, mix64

BUCKETS = 1 << 17
#: Training passages per language, and their length in characters, at most.
PASSAGES = 250
PASSAGE_CHARS = 1200
STEPS = 40
#: Bytes of text labelled together, about; each takes some hundred bytes of memory.
LABEL_BYTES = 1 << 19
BLOCK = 96
UNKNOWN = "und"

# Bytes of ASCII letters, and of all characters beyond ASCII, of which ``_without_letters`` tells the rest.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LETTER[128:] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class WordFeatures:
    """Hashed features of distinct words, one after the other."""

    word: np.ndarray    # distinct word of each feature
    bucket: np.ndarray
    count: int          # distinct words
    of: np.ndarray      # distinct word of each word of the chunk
    letters: np.ndarray  # whether each word of the chunk has a letter


def _without_letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words of characters beyond ASCII have no Unicode letter, such as dashes and emoji."""
    beyond = np.cumsum(np.r_[0, data >= 128])
    plain = np.cumsum(np.r_[0, _LETTER[data] & (data < 128)])
    out = np.zeros(len(start), bool)
    for i in np.flatnonzero((beyond[end] > beyond[start]) & (plain[end] == plain[start])):
        out[i] = not any(map(str.isalpha, data[start[i]:end[i]].tobytes().decode("utf-8", "ignore")))
    return out


def word_features(chunk: Chunk) -> WordFeatures:
    """Affixes of one to four bytes, inner three-byte pieces and the whole of each distinct word.

    Marks and digits around a word are left out; a word without letters has no features.
    """
    _, first, of = np.unique(chunk.hash, return_index=True, return_inverse=True)
    start, end = chunk.start[first].copy(), chunk.end[first].copy()
    data = np.r_[_FOLD[chunk.data], np.zeros(8, np.uint8)].astype(np.uint64)
    letter = np.r_[_LETTER[chunk.data], True]
    at = np.cumsum(np.r_[0, letter[:-1]])
    has = (at[end] > at[start]) & ~_without_letters(chunk.data, start, end)
    # The first and last letters, found in the running count of letters.
    places = np.flatnonzero(letter[:-1])
    if has.any():
        start[has], end[has] = places[at[start[has]]], places[at[end[has]] - 1] + 1
    size = np.where(has, end - start, 0)
    words, keys = [], []

    def add(which: np.ndarray, kind: int, value: np.ndarray) -> None:
        words.append(which)
        keys.append(mix64(value * np.uint64(64) + np.uint64(kind)))

    for side in (0, 1):
        value = np.zeros(len(first), np.uint64)
        for n in range(1, 5):
            place = start + n - 1 if side == 0 else np.maximum(end - n, 0)
            value = value * np.uint64(256) + data[place]
            which = np.flatnonzero(size >= n)
            add(which, side * 8 + n, value[which])
    which = np.flatnonzero(size > 0)
    add(which, 20, chunk.hash[first][which])
    inner = np.maximum(size - 2, 0)
    which = np.repeat(np.arange(len(first)), inner)
    place = np.repeat(start, inner) + np.arange(len(which)) - np.repeat(np.cumsum(inner) - inner, inner)
    add(which, 21, (data[place] * np.uint64(256) + data[place + 1]) * np.uint64(256) + data[place + 2])
    return WordFeatures(np.concatenate(words), (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64),
                        len(first), of, has[of])


@dataclass
class Chain:
    """Chances of each label for each word, and of each neighbouring pair of labels summed over the text."""

    label: np.ndarray
    pairs: np.ndarray


def forward_backward(scores: np.ndarray, begins: np.ndarray, start: np.ndarray, change: np.ndarray) -> Chain:
    """Exact label chances for texts laid end to end; ``begins`` marks each text's first word.

    The chain is cut into blocks that advance together. A first pass multiplies each
    block's steps into one matrix, a short scan links the blocks, and a second pass
    fills them in.
    """
    words, labels = scores.shape
    blocks = max(1, -(-words // BLOCK))
    full = blocks * BLOCK
    emit = np.ones((full, labels))
    emit[:words] = np.exp(scores - scores.max(1, keepdims=True))
    new = np.zeros(full, bool)
    new[:words] = begins
    new[words:words + 1] = True  # what fills the last block is no part of the last text
    emit, new = emit.reshape(blocks, BLOCK, labels), new.reshape(blocks, BLOCK)
    hop, enter = np.exp(change), np.exp(start)

    def step(state: np.ndarray, t: int) -> np.ndarray:
        moved = state @ hop
        fresh = new[:, t]
        if fresh.any():
            moved[fresh] = state[fresh].sum(-1, keepdims=True) * enter
        moved *= emit[:, t].reshape(blocks, *([1] * (state.ndim - 2)), labels)
        return moved / np.maximum(moved.sum(tuple(range(1, state.ndim)), keepdims=True), 1e-300)

    whole = np.broadcast_to(np.eye(labels), (blocks, labels, labels)).copy()
    for t in range(BLOCK):
        whole = step(whole, t)
    before, after = np.ones((blocks, labels)) / labels, np.ones((blocks, labels)) / labels
    for b in range(1, blocks):
        state = before[b - 1] @ whole[b - 1]
        before[b] = state / state.sum()
    for b in range(blocks - 2, -1, -1):
        state = whole[b + 1] @ after[b + 1]
        after[b] = state / state.sum()
    forward = np.empty((blocks, BLOCK, labels))
    state = before
    for t in range(BLOCK):
        forward[:, t] = state = step(state, t)
    backward = np.empty((blocks, BLOCK, labels))
    state = after
    for t in range(BLOCK - 1, -1, -1):
        backward[:, t] = state
        weighed = state * emit[:, t]
        state = weighed @ hop.T
        fresh = new[:, t]
        state[fresh] = (weighed[fresh] @ enter)[:, None]
        state /= np.maximum(state.sum(1, keepdims=True), 1e-300)
    forward, backward, emit = (x.reshape(full, labels)[:words] for x in (forward, backward, emit))
    label = forward * backward
    label /= label.sum(1, keepdims=True)
    inside = np.flatnonzero(~begins[1:])
    left, right = forward[inside], (emit * backward)[inside + 1]
    total = np.maximum(((left @ hop) * right).sum(1, keepdims=True), 1e-300)
    return Chain(label, (left / total).T @ right * hop)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket by language
    start: np.ndarray
    change: np.ndarray

    def scores(self, features: WordFeatures) -> np.ndarray:
        """Score of each word of the chunk for each language."""
        per_word = np.stack([np.bincount(features.word, self.weights[features.bucket, k], features.count)
                             for k in range(len(self.languages))], 1)
        return per_word[features.of]


def fit(passages: list[str], languages: list[str], steps: int = STEPS, penalty: float = 1e-6) -> LanguageModel:
    """Fit on passages with their languages, by Adam on the exact likelihood of the label chain."""
    names = sorted(set(languages))
    code = {n: i for i, n in enumerate(names)}
    random = np.random.default_rng(7)
    runs = []
    for text, language in zip(passages, languages):
        words, at = text.split(), 0
        while at < len(words):
            n = int(random.integers(8, 80))
            runs.append((words[at:at + n], code[language]))
            at += n
    runs = [runs[i] for i in random.permutation(len(runs))]
    texts = [" ".join(w for words, _ in runs[i:i + 3] for w in words) for i in range(0, len(runs), 3)]
    truth = np.array([k for words, k in runs for _ in words], np.int64)
    if len(names) < 2 or not len(truth):
        return LanguageModel(names, np.zeros((BUCKETS, len(names))), np.zeros(len(names)), np.zeros((len(names),) * 2))
    chunk = next(chunks(pa.array(texts), limit=1 << 40))
    features = word_features(chunk)
    begins = np.r_[True, chunk.row[1:] != chunk.row[:-1]]
    used, column = np.unique(features.bucket, return_inverse=True)
    labels = len(names)
    theta = np.zeros((len(used) + 1 + labels, labels))
    moment, square = np.zeros_like(theta), np.zeros_like(theta)
    seen = np.eye(labels)[truth]
    seen_pairs = np.zeros((labels, labels))
    inside = np.flatnonzero(~begins[1:])
    np.add.at(seen_pairs, (truth[inside], truth[inside + 1]), 1)
    for step in range(1, steps + 1):
        w = theta[:len(used)]
        per_word = np.stack([np.bincount(features.word, w[column, k], features.count) for k in range(labels)], 1)
        chain = forward_backward(per_word[features.of], begins, theta[len(used)], theta[len(used) + 1:])
        error = chain.label - seen
        by_word = np.stack([np.bincount(features.of, error[:, k], features.count) for k in range(labels)], 1)
        slope = np.r_[np.stack([np.bincount(column, by_word[features.word, k], len(used)) for k in range(labels)], 1),
                      error[begins].sum(0)[None], chain.pairs - seen_pairs] / len(truth)
        slope[:len(used)] += penalty * w
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        theta -= 0.08 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    weights = np.zeros((BUCKETS, labels))
    weights[used] = theta[:len(used)]
    return LanguageModel(names, weights, theta[len(used)], theta[len(used) + 1:])


def fit_labelled(docs: DataFrame, passages: int = PASSAGES, chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Fit on up to ``passages`` passages of up to ``chars`` characters for each value of ``lang``.

    Documents are drawn by a hash of their ids and passages begin anywhere in the
    text; null texts and languages are left out. A language's documents are thinned by
    their number first, so what meets in one task does not grow with the table.
    """
    usable = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    # One row per language.
    shares = usable.groupBy("lang").agg(F.least(F.lit(1.0), 5 * passages / F.count("*")).alias("share"))
    thin = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)) < F.col("share")
    begin = 1 + F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.length("text") - chars, F.lit(0)) + 1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (usable.join(F.broadcast(shares), "lang").filter(thin)
             .select("doc_id", "lang", F.substring("text", begin.cast("int"), F.lit(chars)).alias("text"))
             .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= passages).select("lang", "text").collect())
    return fit([r.text for r in drawn], [r.lang for r in drawn])


def _labelled(model: LanguageModel, texts: pa.Array) -> Iterator[tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]]:
    """Consecutive rows of a column with each row's language (its place, or one beyond the last), its share and switches."""
    for chunk in chunks(texts, limit=LABEL_BYTES):
        best, share, switches = np.full(chunk.rows, len(model.languages)), np.zeros(chunk.rows), np.zeros(chunk.rows, np.int64)
        if len(chunk.row) and model.languages:
            features = word_features(chunk)
            begins = np.r_[True, chunk.row[1:] != chunk.row[:-1]]
            chance = forward_backward(model.scores(features), begins, model.start, model.change).label
            chance[~features.letters] = 0
            total = np.stack([np.bincount(chunk.row, chance[:, k], chunk.rows) for k in range(chance.shape[1])], 1)
            some = np.bincount(chunk.row, features.letters, chunk.rows) > 0
            best[some] = total[some].argmax(1)
            share[some] = np.minimum(total[some].max(1) / total[some].sum(1), 1)
            top = chance.argmax(1)
            changed = ~begins[1:] & (top[1:] != top[:-1]) & features.letters[1:] & features.letters[:-1]
            switches = np.bincount(chunk.row[1:][changed], minlength=chunk.rows)
        yield chunk, best, share, switches


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the whole ``text`` of every row.

    Returns doc_id, lang_pred (the language expected for most words that have a
    letter, or ``und`` for a null text or one without letters), score (its
    expected share of those words; 0 for ``und``) and n_switches (how often
    neighbouring words change their likeliest language). Ties go to the first
    language by name. Repeated rows are labelled alike; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for chunk, best, share, switches in _labelled(shared.value, batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.first:chunk.first + chunk.rows], pa.array(names[best], pa.string()),
                     pa.array(share), pa.array(switches, pa.int64())], ["doc_id", "lang_pred", "score", "n_switches"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(tidy(label), "doc_id long, lang_pred string, score double, n_switches long"))


def in_known_language(docs: DataFrame, model: LanguageModel, min_share: float) -> DataFrame:
    """The rows of ``docs``, whole and unchanged, of which a language holds a share of ``min_share`` or more.

    Null texts and those without letters are left out. Rows are labelled and kept
    in one pass, so no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(best < len(shared.value.languages)) & (share >= min_share) for _, best, share, _ in _labelled(shared.value, batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([*kept, np.empty(0, bool)])))

    return docs.mapInArrow(tidy(keep), docs.schema)
