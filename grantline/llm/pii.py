"""Personal data: fixed forms, and further identifiers found by their contexts.

Addresses, IP numbers, card numbers and phone numbers in their usual forms are
seeds. The words around them become patterns; patterns and the values that they
surround score each other in a few rounds, and patterns that almost only
surround known identifiers reveal others, written in forms of their own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# A word with an at sign or a digit.
_MARKED = re.compile(r"(?<![^ \t-\r])[^ \t-\r@0-9]*[@0-9][^ \t-\r]*")
# An address in words, as in "name at example dot com".
_SPELLED = re.compile(r"(?<![\w.+%-])[\w.+%-]+[ \t]+[(\[{<]?at[)\]}>]?[ \t]+[\w-]+(?:(?:\.|[ \t]+[(\[{<]?dot[)\]}>]?[ \t]+)[\w-]+)+", re.IGNORECASE)
_EDGES = "\"'`()[]{}<>,;:!?.*#$%&|="


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of identifiers in their usual forms, by kind and start."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append(("email", start, last))
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for kind, form, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
            for m in form.finditer(text):
                # 19 digits of a card take 37 characters at most; a phone number may hold any number of separators.
                digits = "".join(_DIGIT.findall(m[0])) if kind == "phone" or len(m[0]) < 38 else ""
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def _context(text: str, start: int, end: int) -> list[str]:
    """Patterns around a value: the two words before it, and the words on either side."""
    before, after = text[max(0, start - 80) : start].lower().split()[-2:], text[end : end + 40].lower().split()[:1]
    return ([f"{' '.join(before)} _"] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """``(start, end)`` of what may be an identifier beside the ``known`` ones.

    These are words with an at sign, addresses in words, and runs of words with
    digits on one line, which have 5 digits or more together. A run ends before its
    20th digit, as no identifier is longer, unless a single word has more.
    """
    taken: list[list[int]] = []
    for start, end in sorted((a, b) for _, a, b in known):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    starts = [a for a, _ in taken]

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or taken[before - 1][1] <= start

    out = [m.span() for m in _SPELLED.finditer(text) if free(*m.span())]
    runs: list[tuple[int, int, int]] = []
    for m in _MARKED.finditer(text):
        start, end = m.span()
        if not free(start, end):
            continue
        n = len(_DIGIT.findall(m[0]))
        if "@" in m[0]:
            out.append((start, end))
        elif runs and runs[-1][2] + n < 20 and not text[runs[-1][1] : start].strip(" \t"):
            runs[-1] = (runs[-1][0], end, runs[-1][2] + n)
        else:
            runs.append((start, end, n))
    return out + [(start, end) for start, end, n in runs if n >= 5]


def _mentions(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Values that are or may be identifiers, with their kind (null if unknown) and patterns."""
    out = [{"kind": k, "start": a, "end": b, "value": text[a:b].lower(), "patterns": _context(text, a, b)} for k, a, b in known]
    for first, last in _candidates(text, known):
        whole = text[first:last]
        # A bracket that closes within the value belongs to it.
        start = last - len(whole.lstrip(_EDGES.replace("(", "") if ")" in whole.rstrip(_EDGES) else _EDGES))
        end = first + len(whole.rstrip(_EDGES))
        if start < end:
            while first and text[first - 1] in _EDGES:
                first -= 1
            patterns = dict.fromkeys(_context(text, start, end) + _context(text, first, end))
            out.append({"kind": None, "start": start, "end": end, "value": text[start:end].lower(), "patterns": list(patterns)})
    return [x for x in out if len(x["value"]) <= 200]


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, base, mentions`` per row: the fixed forms, and what takes part in the search for others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, mentions = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                known = fixed_forms(text)
                base.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
                mentions.append(_mentions(text, known))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(base, span), pa.array(mentions, mention)],
                                             names=["doc_id", "text_key", "base", "mentions"])

    place = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    span = pa.list_(pa.struct(place))
    mention = pa.list_(pa.struct([*place, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, base array<struct<kind:string,start:long,end:long>>, "
             "mentions array<struct<kind:string,start:long,end:long,value:string,patterns:array<string>>>")


def _trusted(links: DataFrame, rounds: int, least_values: int, least_score: float) -> DataFrame:
    """``pattern, kind`` of the patterns that surround almost only identifiers of one kind.

    ``links`` has each distinct pattern and value, with the value's kind if it is
    known. A pattern scores the mean of its values' scores, one value that is no
    identifier added; a value that isn't known scores the mean of its patterns.
    """
    kinds = links.where(F.col("kind").isNotNull()).groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"))
    kinds = kinds.groupBy("pattern").agg(F.max_by("kind", F.struct("n", "kind")).alias("of"), F.sum("n").alias("seeds"), F.max("n").alias("most"))
    kinds = kinds.where((F.col("seeds") >= least_values) & (F.col("most") >= least_score * F.col("seeds"))).select("pattern", "of")
    graph = links.join(kinds, "pattern").select("pattern", "of", "value", F.col("kind").isNotNull().cast("double").alias("seed"))
    scores = graph.select("*", F.col("seed").alias("score"))
    for _ in range(rounds):
        patterns = scores.groupBy("pattern", "of").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"))
        values = graph.join(patterns.drop("of"), "pattern").groupBy("value").agg(F.avg("trust").alias("mean"))
        scores = graph.join(values, "value").select("pattern", "of", "value", "seed", F.greatest("seed", "mean").alias("score"))
    return patterns.where(F.col("trust") >= least_score).select("pattern", F.col("of").alias("kind"))


def _spread(links: DataFrame, store: Materializer, rounds: int, least_values: int, least_score: float) -> DataFrame:
    """``pattern, kind`` of all trusted patterns, those that only newly found values lead to included.

    The values around which a trusted pattern stands count as known when patterns are judged again, until
    none is added. A pattern once trusted stays so.
    """
    trusted, before = None, 0
    while True:
        found = _trusted(links, rounds, least_values, least_score)
        if trusted is not None:
            found = trusted.unionByName(found.join(trusted, "pattern", "left_anti"))
        trusted, seen = store.write_observed(found, F.count(F.lit(1)).alias("patterns"))
        if seen["patterns"] == before:
            return trusted
        before = seen["patterns"]
        new = links.where(F.col("kind").isNull()).join(trusted.withColumnRenamed("kind", "new"), "pattern").groupBy("value").agg(F.min("new").alias("new"))
        links = store.write(links.join(new, "value", "left").select("pattern", "value", F.coalesce("kind", "new").alias("kind")))


def find_personal_data(docs: DataFrame, store: Materializer, rounds: int = 3, least_values: int = 5, least_score: float = 0.8) -> DataFrame:
    """``doc_id, text_key, base, spans`` for every row of ``docs``.

    ``base`` holds the fixed forms and ``spans`` those and the values found by
    context, both as ``kind, start, end`` (code points, end exclusive) in the order
    of ``KINDS``, then start. ``text_key`` is ``xxhash64`` of the text. A pattern is
    trusted with ``least_values`` distinct known values or more and a score of
    ``least_score``; what it surrounds is known from then on. A null or empty text has no spans; repeated rows get equal ones.
    """
    scanned = store.write(_scan(docs))
    mentions = scanned.select("doc_id", "text_key", F.inline("mentions"))
    links = mentions.select("value", F.explode("patterns").alias("pattern"), "kind").groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    trusted = _spread(links, store, rounds, least_values, least_score)
    unknown = mentions.where(F.col("kind").isNull()).select("doc_id", "text_key", "start", "end", F.explode("patterns").alias("pattern"))
    found = unknown.join(trusted, "pattern").groupBy("doc_id", "text_key", "start", "end").agg(F.min("kind").alias("kind"))
    found = found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    rows = scanned.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    order = F.transform(F.array(*map(F.lit, KINDS)), lambda k: F.array_sort(F.filter(F.concat("base", "more"), lambda s: s["kind"] == k)))
    return rows.select("doc_id", "text_key", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.flatten(order)).alias("spans"))


def mask_personal_data(docs: DataFrame, store: Materializer) -> DataFrame:
    """``docs`` with every span found replaced by its kind, as in ``[EMAIL]``; ``n_chars``, if there, follows.

    Overlapping spans are masked together under the kind of the first. All other
    columns, whatever their names, and texts without spans stay as they are.
    """
    spans = find_personal_data(docs, store).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    # Spans grow with the documents: hash them, and let the texts stream past unsorted.
    spans = store.finish(spans.select(F.struct("doc_id", "text_key", "spans").alias("found"))).hint("shuffle_hash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts = [_mask(t.as_py(), s.as_py()) for t, s in zip(columns[at], batch.column(1), strict=True)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names, at = docs.columns, docs.columns.index("text")
    packed = docs.select(F.struct("*").alias("document"))
    here, there = F.col("document"), F.col("found")
    joined = packed.join(spans, here["doc_id"].eqNullSafe(there["doc_id"]) & (F.xxhash64(here["text"]) == there["text_key"]), "left")
    masked = joined.select("document", there["spans"].alias("spans")).mapInArrow(run, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def _mask(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    out, upto = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= upto:
            out += [text[upto : s["start"]], f"[{s['kind'].upper()}]"]
        upto = max(upto, s["end"])
    return "".join([*out, text[upto:]])


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts of each kind in its usual form, a digest of their places, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), Materializer(spark, "pii"))
    return found.select("doc_id", *(_count(k) for k in KINDS), F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
