"""Byte-pair encoding with an automaton, and decoding by its arc labels.

The merges are compiled into a deterministic automaton over tokens. It
starts as one state with a loop for each byte. The gadget of a merge
``(left, right) -> joined`` gives ``joined`` an arc wherever ``left`` can
stand before ``right``, a state that copies that of ``right``, and takes the
arc of ``right`` away from the state of ``left``. States are copied on write:
a gadget stores only its time, its two parts and the arc it removes, so a
vocabulary compiles in linear time and memory. The paths left are exactly the
token sequences that merging by rank gives, and a word has one such path.

A text is cut into words by the byte-level split pattern; each word takes the
automaton's path through its bytes. NULL texts count as empty.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose encoding a task keeps, and the longest such word; longer or later ones are encoded anew.
CACHED_WORDS = 600_000
CACHED_CHARS = 64
#: Automaton steps that a task keeps in its table.
KEPT_STEPS = 2_000_000


def byte_symbols() -> dict[str, int]:
    """The vocabulary file's printable symbol for each of the 256 bytes.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenAutomaton:
    """Automaton whose only path over a word's bytes is the word's encoding."""

    def __init__(self, alphabet: Iterable[tuple[bytes, int]], merges: Iterable[tuple[bytes, bytes]], ids: dict[bytes, int]) -> None:
        self.token: dict[bytes, int] = dict(alphabet)
        self.label: dict[int, bytes] = {i: b for b, i in self.token.items()}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.made: dict[int, int] = dict.fromkeys(self.label, -1)
        self.removed: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(merges):
            self._add_gadget(time, left, right, ids[left + right])
        self.steps: dict[int, bool] = {}
        self.prefixes: dict[int, int] = {}
        self.prefix_token = [-1]
        for label, token in self.token.items():
            node = 0
            for byte in label:
                after = self.prefixes.get(node << 8 | byte)
                if after is None:
                    after = self.prefixes[node << 8 | byte] = len(self.prefix_token)
                    self.prefix_token.append(-1)
                node = after
            self.prefix_token[node] = token

    def _add_gadget(self, time: int, left: bytes, right: bytes, joined: int) -> None:
        a, b = self.token[left], self.token[right]
        self.removed.setdefault((a, b), time)
        if joined not in self.made:
            self.token[left + right], self.label[joined] = joined, left + right
            self.left[joined], self.right[joined], self.made[joined] = a, b, time

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can follow the token that led to ``state``.

        The later made of the two inherited its arcs when it was made: a state
        from that of its right part, an arc from that of its left part.
        """
        before = 1 << 60
        while self.removed.get((state, token), before) >= before:
            a, b = self.made[state], self.made[token]
            if a < 0 and b < 0:
                return True
            if a > b:
                state, before = self.right[state], a
            else:  # of three equal parts the first two are joined, so the arc goes before its own gadget's
                token, before = self.left[token], b + 1
        return False

    def _matches(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """Tokens whose label stands at ``at``, each with its end, shortest first."""
        found, node = [], 0
        follow, ends = self.prefixes.get, self.prefix_token
        for end in range(at, len(word)):
            node = follow(node << 8 | word[end])
            if node is None:
                break
            token = ends[node]
            if token >= 0:
                found.append((token, end + 1))
        return found

    def encode(self, word: bytes) -> list[int]:
        """The tokens of the path over a word's bytes.

        The path to a byte position is unique, so a position from which no arc
        leads on is never tried again and the walk is linear in the word.
        """
        n, at, last = len(word), 0, -1
        path: list[int] = []
        places: list[int] = []
        untried = [self._matches(word, 0)]
        dead: set[int] = set()
        steps = self.steps
        while at < n:
            options = untried[-1]
            while options:
                token, end = options.pop()
                if end in dead:
                    continue
                if last >= 0:
                    key = last << 32 | token
                    fits = steps.get(key)
                    if fits is None:
                        if len(steps) >= KEPT_STEPS:
                            steps.clear()
                        fits = steps[key] = self.has_arc(last, token)
                    if not fits:
                        continue
                path.append(token)
                places.append(at)
                at, last = end, token
                if at < n:
                    untried.append(self._matches(word, at))
                break
            else:
                dead.add(at)
                untried.pop()
                path.pop()
                at = places.pop()
                last = path[-1] if path else -1
        return path


class Tokenizer:
    """Encoder and decoder of a byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()

        def as_bytes(text: str) -> bytes:
            return bytes(symbols[c] for c in text)

        special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        alphabet = [(bytes([b]), ids[bytes([b])]) for b in range(256)]
        self.automaton = TokenAutomaton(alphabet, ((as_bytes(a), as_bytes(b)) for a, b in pairs), ids)
        self.labels = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, label in self.automaton.label.items():
            self.labels[token] = label
        for text, token in special.items():
            self.labels[token] = text.encode()
        self.special = special
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._words = regex.compile(SPLIT)
        self._known = _WordCache(self.automaton)

    def encode(self, text: str) -> array:
        """Token ids of a whole text; special tokens count wherever their text stands."""
        ids = array("I")
        for part in self._cut.split(text) if self._cut and any(s in text for s in self.special) else (text,):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids.frombytes(b"".join(map(self._known.__getitem__, self._words.findall(part))))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the tokens' labels spell; broken UTF-8 is replaced."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class _WordCache(dict):
    """Encodings of words seen lately, as packed ids."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        packed = array("I", self.automaton.encode(word.encode())).tobytes()
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, compiled once in each Python process."""
    return Tokenizer(path)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, path: str, id_column: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document its id, ``token_ids``, the encoding of its whole text, and the columns to ``keep``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(path)
        for batch in batches:
            for rows in _small(batch):
                ids = [encoder.encode(t.as_py() or "") for t in rows.column(1)]
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids), *rows.columns[2:]], [id_column, "token_ids", *keep])

    kinds = {c: documents.schema[c].dataType.simpleString() for c in (id_column, *keep)}
    columns = [f"{id_column} {kinds[id_column]}", "token_ids array<int>", *(f"{c} {kinds[c]}" for c in keep)]
    return documents.select(id_column, "text", *keep).mapInArrow(encode, ", ".join(columns))


def round_trip_digests(documents: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """Encode and decode every whole text; return sizes and digests of both.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(path)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_text.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], [id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, "text").mapInArrow(digest, f"{id_column} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _small(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def _lists(ids: list[array]) -> pa.Array:
    offsets, joined = array("i", [0]), array("I")
    for x in ids:
        joined.extend(x)
        offsets.append(len(joined))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(joined, pa.int32()))
