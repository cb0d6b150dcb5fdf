"""Document quality from how a public tokenizer's vocabulary fits the text.

Text in a language the vocabulary knows needs few tokens. Noise, broken
encodings, shouting and symbol soup need many, fall back to single bytes or
repeat few tokens. Three figures are taken of every whole text: characters per
token, the share of byte-fallback tokens, and the entropy of its tokens
relative to its length. Each language (or script, where the language is not
given) has its own band of usual values, from quartiles over all its documents;
a document outside a band is rejected. Fixed rules on length and repetition come
first.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged
from tickerlens.llm.words import Chunk, chunks, distinct

MODEL_FILE = "piece_bpe_32k.model"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How many quartile distances beyond the quartiles a figure may lie.
REACH = 3.0
FIGURES = ["chars_per_token", "fallback_share", "token_entropy"]
#: Smallest half-width of each band, for languages whose documents hardly differ.
SLACK = {"chars_per_token": 0.1, "fallback_share": 0.02, "token_entropy": 0.05}
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = "doc_id long, band string, " + ", ".join(f"{c} long" for c in BASE) + ", " + ", ".join(f"{c} double" for c in FIGURES)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Scripts by the first byte of a letter in UTF-8.
SCRIPTS = ["other", "latin", "greek", "cyrillic", "semitic", "indic", "east_asian"]
_SCRIPT = np.zeros(256, np.int64)
_SCRIPT[65:91] = _SCRIPT[97:123] = 1
_SCRIPT[0xC3:0xCA] = 1
_SCRIPT[0xCE:0xD0] = 2
_SCRIPT[0xD0:0xD4] = 3
_SCRIPT[0xD6:0xDC] = 4
_SCRIPT[0xE0] = 5
_SCRIPT[0xE3:0xEE] = 6


def repeated_words(chunk: Chunk) -> np.ndarray:
    """Per row, the words in three-word windows that the row holds twice or more."""
    first, window = chunk.ngrams(3)
    if not len(first):
        return np.zeros(chunk.rows, np.int64)
    row = chunk.row[first]
    order = np.lexsort((window, row))
    same = (row[order][1:] == row[order][:-1]) & (window[order][1:] == window[order][:-1])
    twice = np.zeros(len(first), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    covered = np.zeros(len(chunk.row), bool)
    for k in range(3):
        covered[first[twice] + k] = True
    return np.bincount(chunk.row[covered], minlength=chunk.rows)


def repeated_lines(chunk: Chunk) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line of the row, white space included."""
    if not len(chunk.data):
        return np.zeros(chunk.rows, np.int64)
    newline = chunk.data == 10
    starts = np.unique(np.r_[chunk.offsets[:-1], np.flatnonzero(newline) + 1])
    starts = starts[starts < len(chunk.data)]
    line_of = np.cumsum(np.bincount(starts, minlength=len(chunk.data))) - 1
    row = np.searchsorted(chunk.offsets, starts, "right") - 1
    has_word = np.bincount(line_of[chunk.start], minlength=len(starts)) > 0
    text = chunk.data.tobytes()
    ends = np.r_[starts[1:], len(text)]
    seen: set[tuple[int, bytes]] = set()
    out = np.zeros(chunk.rows, np.int64)
    for r, a, b in zip(row[has_word].tolist(), starts[has_word].tolist(), ends[has_word].tolist()):
        line = (r, text[a:b - (text[b - 1] == 10)])
        if line in seen:
            out[r] += 1
        seen.add(line)
    return out


def base_counts(chunk: Chunk) -> list[np.ndarray]:
    """The columns of BASE for the chunk's rows."""
    inside = np.zeros(len(chunk.data) + 1, np.int64)
    inside[chunk.start] += 1
    np.add.at(inside, chunk.end, -1)
    in_word = np.cumsum(inside)[:-1] > 0
    per_row = lambda flag: np.diff(np.r_[0, np.cumsum(flag)][chunk.offsets])
    return [chunk.words_per_row(), per_row(in_word & ((chunk.data & 0xC0) != 0x80)), per_row(_SYMBOL[chunk.data]),
            repeated_lines(chunk), repeated_words(chunk)]


#: Up to so many bands go to every task, so that documents of a common language do not meet in one.
BANDS_SENT = 50_000


def token_figures(texts: list[str], encoder) -> list[np.ndarray]:
    """The columns of FIGURES for some texts; a text without tokens has zeros."""
    encoded = encoder.encode(texts, num_threads=1)
    sizes = np.array(list(map(len, encoded)), np.int64)
    tokens = np.fromiter((t for e in encoded for t in e), np.int64, int(sizes.sum()))
    row = np.repeat(np.arange(len(texts)), sizes)
    kind = np.zeros(encoder.get_piece_size(), bool)
    for i in range(len(kind)):
        if not encoder.is_byte(i):
            if i > 2:
                break
        else:
            kind[i] = encoder.id_to_piece(i) not in ("<0x09>", "<0x0A>", "<0x0D>")
    some = np.maximum(sizes, 1)
    group, _, count = distinct(row, tokens)
    share = count / some[group]
    entropy = np.bincount(group, -share * np.log2(share), len(texts)) / np.log2(np.maximum(sizes, 2))
    return [np.array(list(map(len, texts))) / some, np.bincount(row, kind[tokens], len(texts)) / some, entropy]


def vocabulary_fit(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document, the fixed rules' counts, the tokenizer figures and the name of its band."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for chunk in chunks(texts, fold=False):
                part = slice(chunk.first, chunk.first + chunk.rows)
                cells = np.bincount(np.searchsorted(chunk.offsets, np.arange(len(chunk.data)), "right") * len(SCRIPTS) - len(SCRIPTS)
                                    + _SCRIPT[chunk.data], minlength=chunk.rows * len(SCRIPTS)).reshape(-1, len(SCRIPTS))
                cells[:, 0] = 0
                script = [SCRIPTS[i] for i in cells.argmax(1)]
                given = batch.column(2)[part.start:part.stop].to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array([g or s for g, s in zip(given, script)], pa.string()),
                     *(pa.array(c, pa.int64()) for c in base_counts(chunk)),
                     *(pa.array(c, pa.float64()) for c in token_figures(texts[part.start:part.stop].to_pylist(), encoder))],
                    ["doc_id", "band", *BASE, *FIGURES])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), "text", lang.cast("string").alias("lang")).mapInArrow(measure, SCHEMA)


def quality_verdicts(docs: DataFrame, model_path: str | None = None, reach: float = REACH) -> DataFrame:
    """Judge the whole ``text`` of every row.

    Returns doc_id, the counts of BASE, base_failed (under 50 words, or more than
    half of the words in repeated three-word windows), kept, the figures and the
    band's name. Null and empty texts count zero everywhere and fail. Quartiles
    are over all documents of a band that pass the fixed rules; a band with no
    such document rejects nothing. Repeated rows are judged alike; columns other
    than doc_id, text and lang are not read.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    figures = staged(vocabulary_fit(docs, model_path).withColumn("base_failed", failed), "vocabulary-fit")
    bands = (figures.filter("not base_failed").groupBy("band")
             .agg(*(F.percentile_approx(c, [0.25, 0.75], 1000).alias(f"{c}_q") for c in FIGURES)))
    bands = staged(bands, "bands")
    if bands.count() <= BANDS_SENT:
        bands = F.broadcast(bands)
    inside = F.lit(True)
    for c in FIGURES:
        low, high = F.col(f"{c}_q")[0], F.col(f"{c}_q")[1]
        slack = F.greatest((high - low) * reach, F.lit(SLACK[c]))
        inside = inside & F.coalesce(F.col(c).between(low - slack, high + slack), F.lit(True))
    return (figures.join(bands, "band", "left")
            .select("doc_id", *BASE, "base_failed", (~F.col("base_failed") & inside).alias("kept"), *FIGURES, "band"))
