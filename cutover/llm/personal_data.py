"""Finds personal data by pattern, and the terms in the same texts that give it away by co-occurrence."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents, forget_shared, in_slices, stored

PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # Starts inside of a number match only if its first digit does, so only that is tried: long numbers take linear time.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Spans of terms: those that name an entity outright are removed, weaker ones generalised.
TERM_KINDS = ("removed_term", "general_term")
KINDS = (*PATTERNS, *TERM_KINDS)
#: Different texts that a term must share with an entity.
LEAST_TEXTS = 3
#: Part of an entity's information that a term reveals when it is generalised, and when it is removed.
GENERALISED, REMOVED = 0.8, 0.95
#: Texts searched at once.
TEXTS = 500
#: One text in so many is counted first, to leave out frequent terms early.
EARLY_PART = 8
#: Terms up to which they are broadcast to be counted; beyond, words are joined by a shuffle.
BROADCAST_TERMS = 1_000_000

#: Characters before the @ of an address, and the pattern of what follows it.
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(PATTERNS["email"].pattern.partition("@")[2])

_WORD = re.compile(r"[^\W\d_]{3,}")
_MARK = {kind: mark for kind, mark in zip(PATTERNS, ("@", ".", None, "+"))}


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and _luhn(digits)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of what the pattern of an email matches, found from each @ outwards in linear time."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity, by kind and then start, in code points."""
    spans = []
    for kind, pattern in PATTERNS.items():
        if kind == "email":
            spans += [(kind, *place) for place in _addresses(text)]
        elif _MARK[kind] is None or _MARK[kind] in text:
            spans += [(kind, *match.span()) for match in pattern.finditer(text) if _holds(kind, match[0])]
    return spans


def free_words(text: str, spans: list[tuple[str, int, int]]) -> dict[str, list[tuple[int, int]]]:
    """All places of each word outside the entities, by the word in lower case."""
    places, begin = {}, 0
    for start, end in [*sorted(span[1:] for span in spans), (len(text), len(text))]:
        for match in _WORD.finditer(text, begin, max(begin, start)):
            places.setdefault(match[0].lower(), []).append(match.span())
        begin = max(begin, end)
    return places


SCANNED = (
    "spans array<struct<kind:string,start:bigint,end:bigint>>, entities array<string>, "
    "words array<struct<term:string,starts:array<int>,ends:array<int>>>"
)


def scan_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text_hash``, and the entities in each whole text as ``spans`` and as distinct ``entities``.

    Texts that hold an entity also have their ``words`` outside of entities, each with all its places.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    types = [pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))]
    types.append(pa.list_(pa.string()))
    types.append(pa.list_(pa.struct([("term", pa.string()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_shared()
        for batch in in_slices(batches, TEXTS):
            spans, entities, words = [], [], []
            for text in batch.column(2).to_pylist():
                found = find_patterns(text)
                spans.append([dict(zip(("kind", "start", "end"), span)) for span in found])
                entities.append(sorted({text[a:b] for _, a, b in found}))
                places = free_words(text, found) if found else {}
                words.append([{"term": w, "starts": [a for a, _ in at], "ends": [b for _, b in at]} for w, at in places.items()])
            arrays = [pa.array(values, kind) for values, kind in zip((spans, entities, words), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *arrays], ["id", "text_hash", "spans", "entities", "words"])

    return named.mapInArrow(scan, f"id {kind}, text_hash bigint, {SCANNED}")


def shared_entities(scanned: DataFrame) -> DataFrame:
    """Each different text with its ``held`` entities, those that ``LEAST_TEXTS`` texts hold, and its ``words``."""
    holders = stored(scanned.select("text_hash", F.explode("entities").alias("entity")).distinct(), "entity_texts")
    shared = holders.groupBy("entity").agg(F.count("*").alias("entity_texts")).where(F.col("entity_texts") >= LEAST_TEXTS)
    held = holders.join(shared, "entity").groupBy("text_hash").agg(F.collect_list(F.struct("entity", "entity_texts")).alias("held"))
    words = scanned.where(F.size("words") > 0).select("text_hash", "words").dropDuplicates(["text_hash"])
    return stored(words.join(held, "text_hash"), "shared_entities")


def _most_texts(entity_texts: Column, total: int) -> Column:
    """Texts that a term can be in at most to be disclosing, if it is in all texts of the entity."""
    return F.pow(F.lit(float(total)), 1 - GENERALISED) * F.pow(entity_texts, GENERALISED) * (1 + 1e-9)


def meetings(texts: DataFrame, total: int) -> DataFrame:
    """A row for each text, shared entity and term in it that can be disclosing.

    Returns ``text_hash``, ``entity``, ``entity_texts``, ``term``, and the texts in ``texts`` that hold the term as ``uses``.

    A term in too many texts for its entity reveals less than ``GENERALISED`` even if it is in all the entity's texts.
    These frequent words are left out before they meet an entity.
    """
    words = texts.select("text_hash", F.explode("words.term").alias("term"))
    uses = words.groupBy("term").agg(F.count("*").alias("uses")).where(F.col("uses") >= LEAST_TEXTS)
    highest = texts.agg(F.max(F.array_max(F.transform("held", lambda e: e["entity_texts"])))).first()[0] or 0
    listed = words.join(uses.where(F.col("uses") <= _most_texts(F.lit(highest), total)), "term").groupBy("text_hash").agg(
        F.collect_list(F.struct("term", "uses")).alias("terms")
    )
    held = texts.select("text_hash", "held").join(listed, "text_hash").select("text_hash", "terms", F.explode("held").alias("e"))
    held = held.select("text_hash", "e.*", "terms").withColumn("most", _most_texts(F.col("entity_texts"), total))
    terms = F.filter("terms", lambda term: term["uses"] <= F.col("most"))
    return stored(held.select("text_hash", "entity", "entity_texts", F.explode(terms).alias("t")).select("text_hash", "entity", "entity_texts", "t.*"), "meetings")


def _words_elsewhere(scanned: DataFrame, docs: DataFrame, text_column: str, part: Column, terms: DataFrame) -> DataFrame:
    """``term`` once for each different text without entities that holds it, for texts whose ``text_hash`` is in ``part``."""
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    # The same words as in ``free_words``: letters, and numbers that are not decimal digits.
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_hash"), text.alias("text")).where(part)
    words = texts.select("text_hash", F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{Nl}\p{No}]+"))).alias("word"))
    held = words.select("text_hash", F.lower("word").alias("term")).join(terms, "term", "left_semi").distinct()
    with_entity = scanned.where(F.size("spans") > 0).select("text_hash").distinct()
    return held.join(with_entity, "text_hash", "left_anti").select("term")


def count_term_texts(scanned: DataFrame, docs: DataFrame, text_column: str, limits: DataFrame) -> DataFrame:
    """The number of different texts that hold each ``term`` of ``limits`` outside of entities, as ``term_texts``.

    Terms in more than ``most`` texts are left out. Texts are counted in three parts: some of those without entities, those
    with entities, and the rest. A term that is over its limit after one part is not looked up in the next, so the
    words of frequent terms are not carried along.
    """
    early = F.pmod("text_hash", F.lit(EARLY_PART)) == 0
    so_far = limits.withColumn("term_texts", F.lit(0).cast("bigint"))
    parts = (
        lambda terms: _words_elsewhere(scanned, docs, text_column, early, terms),
        lambda terms: scanned.select("text_hash", F.explode("words.term").alias("term")).join(terms, "term", "left_semi").distinct().select("term"),
        lambda terms: _words_elsewhere(scanned, docs, text_column, ~early, terms),
    )
    for words_of in parts:
        more = words_of(so_far.select("term")).groupBy("term").agg(F.count("*").alias("more"))
        counted = so_far.join(more, "term", "left").select("term", "most", (F.col("term_texts") + F.coalesce("more", F.lit(0))).alias("term_texts"))
        so_far = stored(counted.where(F.col("term_texts") <= F.col("most")), "term_texts")
    return so_far.drop("most")


def disclosing_terms(scanned: DataFrame, docs: DataFrame, text_column: str, met: DataFrame, total: int) -> DataFrame:
    """Terms that give an entity away: ``entity``, ``term`` and the ``share`` of its information they reveal.

    The information of an entity is -log2 of the share of texts that hold it. What a term reveals is
    log2 p(entity, term) / (p(entity) p(term)), from counts of whole texts over the corpus. Only pairs seen in
    ``LEAST_TEXTS`` different texts count; all copies of a text are one text.
    """
    together = met.groupBy("entity", "entity_texts", "term", "uses").agg(F.count("*").alias("both")).where(F.col("both") >= LEAST_TEXTS)
    # A term that is in more texts than ``most`` reveals too little, and it is in no fewer than ``uses``.
    most = F.col("both") / F.col("entity_texts") * _most_texts(F.col("entity_texts"), total)
    together = stored(together.where(F.col("uses") <= most), "term_pairs")
    limits = stored(together.groupBy("term").agg(F.max(most).alias("most")), "term_limits")
    with_term = count_term_texts(scanned, docs, text_column, limits)
    total = F.lit(float(total))
    revealed = F.log2(F.col("both") * total / (F.col("entity_texts") * F.col("term_texts")))
    shares = together.join(with_term, "term").select(
        "entity", "term", (revealed / F.greatest(F.log2(total / F.col("entity_texts")), F.lit(1e-9))).alias("share")
    )
    return stored(shares.where(F.col("share") >= GENERALISED), "disclosing_terms")


def term_spans(scanned: DataFrame, docs: DataFrame, text_column: str) -> DataFrame:
    """Every place of a disclosing term in the texts that hold its entity, a row for each different text that has any."""
    total = scanned.select("text_hash").distinct().count()
    texts = shared_entities(scanned)
    met = meetings(texts, total)
    found = met.join(disclosing_terms(scanned, docs, text_column, met, total), ["entity", "term"])
    found = found.groupBy("text_hash", "term").agg(F.max("share").alias("share"))
    words = texts.select("text_hash", F.explode("words").alias("word")).select("text_hash", "word.*")
    kind = F.when(F.col("share") >= REMOVED, TERM_KINDS[0]).otherwise(TERM_KINDS[1])
    places = words.join(found, ["text_hash", "term"]).select(
        "text_hash", kind.alias("kind"), F.explode(F.arrays_zip("starts", "ends")).alias("place")
    )
    span = F.struct("kind", F.col("place.starts").cast("bigint").alias("start"), F.col("place.ends").cast("bigint").alias("end"))
    return stored(places.groupBy(F.col("text_hash").alias("of_hash")).agg(F.sort_array(F.collect_list(span)).alias("terms")), "term_places")


def _with_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    return rows.join(terms, F.col("text_hash") == F.col("of_hash"), "left").drop("of_hash")


def _of_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def find_personal_data(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id column and ``spans`` of each whole text: entities, then disclosing terms.

    Spans are structs of kind, start and end in code points, sorted by kind as in ``KINDS`` and then start. Null and
    empty texts have none. Rows that share an id are searched one by one, and other columns are ignored. An empty
    table gives no rows.
    """
    scanned = stored(scan_texts(docs, id_column, text_column), "personal_data")
    terms = term_spans(scanned, docs, text_column)
    all_spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
        F.concat("spans", *(_of_kind("terms", kind) for kind in TERM_KINDS))
    )
    return _with_terms(scanned, terms).select(F.col("id").alias(id_column), all_spans.alias("spans"))


def _clean(text: str | None, terms: list | None) -> str | None:
    if text is None:
        return None
    spans = find_patterns(text) + [(s["kind"], s["start"], s["end"]) for s in (terms if terms is not None else [])]
    parts, place = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= place:
            parts += [text[place:start], {"removed_term": "", "general_term": "[TERM]"}.get(kind, f"[{kind.upper()}]")]
        place = max(place, end)
    return "".join([*parts, text[place:]]) if parts else text


def remove_personal_data(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with entities in the text replaced by their kind, and disclosing terms generalised or removed.

    All rows and columns stay; texts without findings stay as they are, and null stays null. A text is rewritten
    where it is read; only the places of disclosing terms are looked up.
    """
    scanned = stored(scan_texts(docs, id_column, text_column), "personal_data")
    terms = term_spans(scanned, docs, text_column)

    @F.pandas_udf("string")
    def clean(texts, places):
        return type(texts)([_clean(*pair) for pair in zip(texts, places)], index=texts.index, dtype=object)

    text = F.coalesce(F.col(f"row.{text_column}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select("row", F.xxhash64(text).alias("text_hash"))
    cleaned = _with_terms(rows, terms).withColumn("clean_text", clean(F.col(f"row.{text_column}"), F.col("terms")))
    return cleaned.select(*(
        (F.col("clean_text") if name == text_column else F.col(f"row.`{name}`")).alias(name) for name in docs.columns
    ))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all of ``documents``: counts by kind and every span."""
    found = find_personal_data(documents(spark, base_dir), "doc_id", "text")
    count = {kind: F.size(_of_kind("spans", kind)).cast("bigint") for kind in PATTERNS}
    return found.select(
        "doc_id", *(column.alias(f"n_{kind}") for kind, column in count.items()),
        F.sha2(_joined(_of_kind("spans", *PATTERNS)), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
