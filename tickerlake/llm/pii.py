"""Personal data: direct identifiers and the terms that give them away.

E-mail and IP addresses, card and phone numbers are found by pattern and
check. Words in the same document can reveal an identifier too: corpus counts
say how much of an identifier's information a term carries, as the pointwise
mutual information of the two over the information of the identifier. Terms
above a threshold are treated like the identifier itself, wherever they stand
in a document that holds it.

Everything is built from Spark expressions. Spans are in code points, end
exclusive. NULL and empty texts have no spans. Rows that repeat a document are
each treated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Different texts in which a term must occur together with an identifier.
MIN_TEXTS = 3
#: Share of an identifier's information that a term may reveal.
MAX_DISCLOSURE = 0.8

_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]"
# A run of characters is entered only at its start or where the last match ended, and never given back,
# so that time stays linear in the text; the matches are those of the plain patterns.
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_WORD = r"\p{L}{3,}"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is of its kind."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str | Column, kind: Column) -> Column:
    """All matches of a pattern with their place: the lengths of what stands between them add up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("match")), lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, place, lambda state: state["spans"])).otherwise(empty)


def _of_kind(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, _PATTERNS[kind], F.lit(kind)), lambda s: _holds(kind, s["value"]))


def identifiers(text: Column) -> Column:
    """Spans ``(kind, start, end, value)`` of direct identifiers, by kind, then start."""
    text = F.coalesce(text, F.lit(""))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    worth = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9][ -]?[0-9]"), "phone": text.rlike(r"\+[0-9]")}
    return F.concat(*(F.when(worth[k], _of_kind(text, k)).otherwise(empty) for k in KINDS))


def _words(text: Column) -> Column:
    """The different words of a text as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def find_identifiers(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document its id, a hash of its text, its identifiers and, if it has any, its text."""
    found = documents.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"), "text", identifiers(F.col("text")).alias("spans"))
    return found.withColumn("text", F.when(F.size("spans") > 0, F.col("text")))


def revealing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Per document ``id``, ``text_hash`` and ``risky``, hashes of the terms that disclose too much of its identifiers.

    Probabilities are shares of documents. A term must stand with an identifier
    in several different texts, so copies of a document prove nothing.
    """
    entities = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["value"])))
    held = found.where(F.size("spans") > 0).select("id", "text_hash", "text", F.explode(entities).alias("entity"))
    known = held.groupBy("entity").agg(F.count("*").alias("n_entity"), F.count_distinct("text_hash").alias("texts")).where(F.col("texts") >= MIN_TEXTS).drop("texts")
    terms = held.join(known.select("entity"), "entity", "left_semi").select("entity", "text_hash", F.explode(F.array_distinct(F.transform(_words(F.col("text")), _term))).alias("term"))
    together = terms.groupBy("entity", "term", "text_hash").agg(F.count("*").alias("copies")).groupBy("entity", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    frequency = documents.select(F.explode(F.array_distinct(F.transform(_words(F.col("text")), _term))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = documents.agg(F.count("*").cast("double").alias("total"))
    shared = together.join(known, "entity").join(frequency, "term").join(F.broadcast(total))
    information = F.log2(F.col("total") / F.col("n_entity"))
    mutual = F.log2(F.col("together") * F.col("total") / (F.col("n_entity") * F.col("n_term")))
    risky = shared.where((information > 0) & (mutual > MAX_DISCLOSURE * information)).select("entity", "term")
    return held.select("id", "text_hash", "entity").distinct().join(risky, "entity").groupBy("id", "text_hash").agg(F.collect_set("term").alias("risky"))


def _places(text: Column, words: Column, spans: Column) -> Column:
    """Spans of every place of the words, except within identifiers."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    outside = F.filter(_matches(text, pattern, F.lit(TERM)), lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return F.when(F.size(words) > 0, outside)


def personal_spans(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document ``id``, ``text_hash``, its identifiers (``spans``) and revealing terms (``terms``)."""
    found = checkpointed(find_identifiers(documents, id_column))
    named = revealing_terms(documents, found).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "risky")
    joined = found.join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    words = F.when(F.col("risky").isNotNull(), F.filter(_words(F.col("text")), lambda w: F.array_contains("risky", _term(w))))
    terms = _places(F.col("text"), F.col("words"), F.col("spans"))
    return joined.withColumn("words", words).select("id", "text_hash", "spans", F.coalesce(terms, F.filter("spans", lambda _: F.lit(False))).alias("terms"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap are taken together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind"))))

    def cut(state: Column, span: Column) -> Column:
        end = -span["minus_end"]
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], end).alias("at"), F.when(span["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def without_personal_data(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with their own columns, personal data in ``text`` replaced by its kind."""
    spans = personal_spans(documents, id_column).where("size(spans) + size(terms) > 0").select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.concat("spans", "terms").alias("_spans")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    matched = rows.join(spans, F.col(f"row.{id_column}").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash")), "left")
    clean = F.when(F.col("_spans").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("_spans")))
    return matched.select(*((clean if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns))
