"""Licence scan: notice phrases, identifier tags and the terms they add up to.

One Aho-Corasick automaton finds every phrase over a text's words in a single
pass. An identifier tag is followed by a licence expression; a shunting-yard
parser orders its ``and``, ``or`` and ``with`` and evaluates how free the terms
are. NULL and empty texts have no words, no labels and a score of 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence family, counted at every place they stand.
FAMILIES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Longer or other notices and the licence they grant.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc0": "cc0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

#: How free the terms of a licence are, by the start of its name: 1 permissive, 0 none granted.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0, "cc-by": 0.9,
    "cc-by-sa": 0.6, "mpl": 0.7, "epl": 0.7, "lgpl": 0.7, "gpl": 0.5, "agpl": 0.4, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "proprietary": 0.0,
}
#: What an exception (``with``) makes of copyleft terms, and what an unknown licence counts as.
WITH_EXCEPTION, UNKNOWN = 0.7, 0.1

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[a-z0-9.+-]+")
_IDENTIFIER = re.compile(r"[a-z0-9.+]+(?:-[a-z0-9.+]+)+|[a-z]+[0-9][a-z0-9.+]*")
_FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def freedom(name: str) -> float:
    """How free a licence is, by the longest known start of its name."""
    known = [k for k in FREEDOM if name == k or name.startswith(k + "-")]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def _names_licence(token: str) -> bool:
    """Whether a word after an operator is a licence: a known name, or one with a version or parts like an identifier."""
    return freedom(token) != UNKNOWN or bool(_IDENTIFIER.fullmatch(token))


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; ``with`` binds tightest, then ``and``.

    Reading stops where the text is no longer an expression, as a tag's line
    may go on with other words. A missing closing bracket is taken as given.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in _TOKEN.findall(expression.lower()):
        if operand:
            if token == "(":
                waiting.append(token)
            elif token == ")" or token in _PRECEDENCE or (out and not _names_licence(token.strip("."))):
                break
            else:
                out.append(token.strip("."))
                operand = False
        elif token == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = True
        else:
            break
    if operand and waiting and waiting[-1] in _PRECEDENCE:
        waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[list[str], float | None]:
    """The licences that an expression names and how free its terms are.

    ``or`` leaves the choice, so the freest counts; ``and`` binds to both, so
    the strictest does; an exception loosens copyleft terms.
    """
    names: list[str] = []
    values: list[float] = []
    sources: list[str] = []
    for token in postfix(expression):
        if token not in _PRECEDENCE:
            values.append(freedom(token))
            sources.append(token)
            continue
        if len(values) < 2:
            break
        right, exception = values.pop(), sources.pop()
        if token == "with":
            values[-1] = max(values[-1], WITH_EXCEPTION) if freedom(exception) == UNKNOWN else values[-1]
        else:
            names.append(exception)
            values[-1] = min(values[-1], right) if token == "and" else max(values[-1], right)
    return sorted({*names, *sources} - {""}), values[0] if values else None


@cache
def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*FAMILIES, *NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> dict:
    """Word count, places of family phrases, labels and score of one whole text."""
    text = text or ""
    words = text.encode("utf-8", "replace").translate(_FOLD).split()
    joined = b" " + b" ".join(words) + b" "
    places: list[int] = []
    families: set[str] = set()
    labels: set[str] = set()
    terms: list[float] = []
    tagged, counted, at = False, 0, 0
    for end, phrase in phrase_automaton().iter(joined.decode("latin-1")):
        if phrase == TAG:
            tagged = True
        elif phrase in FAMILIES:
            counted, at = counted + joined.count(b" ", at, end), end  # spaces before the closing one
            places.append(counted - phrase.count(" ") - 1)
            families.add(FAMILIES[phrase])
        else:
            labels.add(NOTICES[phrase])
    terms += [freedom(x) for x in families | labels]
    for found in _EXPRESSION.finditer(text) if tagged else ():
        names, value = evaluate(found[1])
        labels.update(names)
        terms += [] if value is None else [value]
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(families)),
        "labels": ",".join(sorted(families | labels)),
        "score": min(terms, default=0.0),
    }


SCAN = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
_SCAN_COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_scan(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document its id, the licences that its whole text declares and their score."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan(t.as_py()) for t in batch.column(1)], SCAN)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], [id_column, *SCAN.names])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, "text").mapInArrow(find, f"{id_column} {kind}, {_SCAN_COLUMNS}")
