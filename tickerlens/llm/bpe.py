"""Byte-pair encoding of whole texts by a trie of their distinct words.

The vocabulary joins symbols inside words only, so a text's encoding is the
encodings of its words in a row. Of each Arrow batch, the distinct words not
seen before go into a trie. One depth-first walk gives every prefix in the trie
the last token of its encoding: it is the one vocabulary entry that ends the
prefix and that stands beside the last token of what comes before it without
merging across the border. A prefix shared by many words is worked out once,
and a word's tokens are read off by stepping back from its end.

The work is narrow: texts are never shuffled. Each Python worker keeps a
bounded table of encoded words, which only saves time.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickerlens.llm.stage import tidy

KNOWN_WORDS = 200_000
#: Texts encoded together.
PART = 500
VOCABULARY_FILE = "word_bpe_49k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Control characters that str.split() takes for white space and Unicode does not.
NOT_SPACE = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
NEVER = 1 << 30


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    symbol = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbol[b] for b in range(256)]


class WordVocabulary:
    """A vocabulary of merges with word ends, as read from a ``tokenizers`` JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.token = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for text, i in [*ids.items(), *self.special.items()]:
            self.token[i] = text
        self.rank: dict[tuple[int, int], int] = {}
        size = len(self.token)
        self.made, self.first, self.last = [-1] * size, [-1] * size, [-1] * size  # rank and parts of each merged token
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            token = ids[left + right]
            self.made[token], self.first[token], self.last[token] = rank, *pair
        self.beside: dict[tuple[int, int], bool] = {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(size)]
        self.symbols = byte_symbols()
        inner, final = {}, {}
        for text, i in ids.items():
            if self.made[i] < 0 or self._whole(i):
                if text.endswith(self.end) and text != self.end:
                    final[text[:-len(self.end)]] = i
                else:
                    inner[text] = i
        self.inner, self.final = inner, final
        # What an entry can begin with: the longest such ending of a prefix tells all entries that end it.
        self.begins = {text[:n] for text in [*inner, *final] for n in range(len(text) + 1)}
        self.next: dict[str, str] = {}
        self.endings: dict[str, tuple[list[tuple[int, int]], list[tuple[int, int]]]] = {}

    def _merges_across(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether encoding the two tokens' text merges across their border at a rank below ``before``.

        Walks back in time over the pairs of symbols that meet at the border while
        both tokens are built. A pair merges if its rank comes before the merges
        that take up either symbol; of equal merges the leftmost comes first.
        """
        rank, made, first, last = self.rank, self.made, self.first, self.last
        left_until = right_until = before
        while True:
            r = rank.get((left, right))
            if r is not None and r < left_until and r <= right_until and r < before:
                return True
            if made[left] > made[right]:
                left_until, left = made[left], last[left]
            elif made[right] >= 0:
                right_until, right = made[right], first[right]
            else:
                return False

    def _whole(self, token: int) -> bool:
        """Whether a token's own text is encoded as that token."""
        todo = [token]
        while todo:
            t = todo.pop()
            if self.made[t] >= 0:
                if self._merges_across(self.first[t], self.last[t], self.made[t]):
                    return False
                todo += [self.first[t], self.last[t]]
        return True

    def can_stand(self, left: int, right: int) -> bool:
        """Whether two tokens can be neighbours in an encoding."""
        pair = left, right
        if (known := self.beside.get(pair)) is None:
            if len(self.beside) > 2_000_000:
                self.beside.clear()
            known = self.beside[pair] = not self._merges_across(left, right)
        return known

    def _ending(self, text: str) -> str:
        """The longest ending of ``text`` that some entry begins with; its entries are noted on the way."""
        ending = next(text[n:] for n in range(len(text) + 1) if text[n:] in self.begins)
        if ending not in self.endings:
            ends = [(len(ending) - n, ending[n:]) for n in range(len(ending))]
            self.endings[ending] = tuple([(n, table[t]) for n, t in ends if t in table] for table in (self.inner, self.final))
        self.next[text] = ending
        return ending

    def _last(self, candidates: list[tuple[int, int]], depth: int, tokens: list[int]) -> tuple[int, int]:
        """Length and id of the last token of a prefix ``depth`` symbols long."""
        beside = self.beside
        for n, token in candidates:
            if n == depth:
                return n, token
            ok = beside.get((tokens[depth - n], token))
            if ok or ok is None and self.can_stand(tokens[depth - n], token):
                return n, token
        raise ValueError("the vocabulary lacks a byte")

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct pieces (in byte symbols) by one depth-first walk over their trie.

        Sorted words are a trie's leaves in depth-first order: the walk goes back up
        to the prefix a word shares with the one before and down from there. The
        lists hold the states of the current path.
        """
        out: dict[str, bytes] = {}
        tokens, lengths, endings = [0], [0], [""]
        after, known_endings, id_bytes, last = self.next, self.endings, self.id_bytes, self._last
        before = ""
        for piece in sorted(pieces):
            size, shared = len(piece), 0
            most = min(size, len(tokens)) - 1
            while shared < most and piece[shared] == before[shared]:
                shared += 1
            del tokens[shared + 1:], lengths[shared + 1:], endings[shared + 1:]
            ending = endings[shared]
            for depth in range(shared + 1, size + 1):
                text = ending + piece[depth - 1]
                ending = after.get(text)
                if ending is None:
                    ending = self._ending(text)
                if depth == size:
                    break
                n, token = last(known_endings[ending][0], depth, tokens)
                tokens.append(token)
                lengths.append(n)
                endings.append(ending)
            n, token = last(known_endings[ending][1], size, tokens)
            found, at = [id_bytes[token]], size - n
            while at:
                found.append(id_bytes[tokens[at]])
                at -= lengths[at]
            found.reverse()
            out[piece] = b"".join(found)
            before = piece
        return out

    def encode_words(self, words: Iterable[str], known: dict[str, bytes]) -> dict[str, bytes]:
        """Ids (little-endian unsigned 32-bit) of words without white space, normalised here.

        ``known`` gathers the encodings of their pieces.
        """
        whole: dict[str, str] = {}
        parts: dict[str, list[str | bytes]] = {}
        for word in words:
            if word.isascii() and word.isalpha():
                whole[word] = word.lower()
                continue
            parts[word] = found = []
            for k, run in enumerate(self.special_pattern.split(word) if self.special_pattern and "<" in word else [word]):
                if k % 2:
                    found.append(self.id_bytes[self.special[run]])
                    continue
                # Characters are lowered one by one: a sigma at a word's end is not special.
                run = run.lower() if run.isascii() else unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
                for piece in PIECES.findall(run):
                    if not (piece.isascii() and piece.isprintable()):
                        piece = "".join(map(self.symbols.__getitem__, piece.encode()))
                    found.append(piece)
        pieces = {*whole.values(), *(p for found in parts.values() for p in found if isinstance(p, str))}
        if len(known) + len(pieces) > KNOWN_WORDS:
            known.clear()
        known.update(self.encode_pieces(pieces.difference(known)))
        return ({word: known[piece] for word, piece in whole.items()}
                | {word: b"".join([p if isinstance(p, bytes) else known[p] for p in found]) for word, found in parts.items()})

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by spaces, as a vocabulary file without a decoder defines it."""
        return " ".join(map(self.token.__getitem__, ids))


def vocabulary_source(path: str | None = None) -> str:
    """Text of the vocabulary file at ``path``, by default in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def encode_texts(texts: list[str | None], vocabulary: WordVocabulary, known: dict[str, bytes],
                 pieces: dict[str, bytes]) -> Iterator[bytes]:
    """Ids of each text as bytes; ``known`` and ``pieces`` gather what is encoded."""
    for at in range(0, len(texts), PART):
        split = [(WHITE_SPACE.split(t) if NOT_SPACE.search(t) else t.split()) if t else [] for t in texts[at:at + PART]]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set().union(*split)
        known.update(vocabulary.encode_words(new, pieces))
        for words in split:
            yield b"".join(map(known.__getitem__, words))


def encode_documents(docs: DataFrame, path: str | None = None, digests: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every row and decode it again.

    Returns doc_id, n_tokens and either tokens (array of ids) and decoded (text),
    or with ``digests`` their SHA-256: ids_sha256 over the ids as little-endian
    unsigned 32-bit integers, decoded_sha256 over the decoded text in UTF-8.
    A null or blank text has no tokens and decodes to the empty text. Repeated
    rows are encoded each on its own; other columns are not read.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary_source(path))
    schema = "doc_id long, n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "tokens array<int>, decoded string")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built anew by each task, in a second: tables that workers kept would take memory from all later work.
        vocabulary, known, pieces = WordVocabulary(source.value), {}, {}
        # In small parts, so that few texts and their tokens are held at once.
        for batch in (batch.slice(at, PART) for batch in batches for at in range(0, batch.num_rows, PART)):
            counts, left, right = [], [], []
            for ids in encode_texts(batch.column(1).to_pylist(), vocabulary, known, pieces):
                numbers = np.frombuffer(ids, "<u4")
                decoded = vocabulary.decode(numbers.tolist())
                counts.append(len(numbers))
                left.append(hashlib.sha256(ids).hexdigest() if digests else numbers.astype(np.int32))
                right.append(hashlib.sha256(decoded.encode()).hexdigest() if digests else decoded)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()),
                pa.array(left, pa.string() if digests else pa.list_(pa.int32())), pa.array(right, pa.string())],
                ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["tokens", "decoded"])])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(tidy(encode), schema)
