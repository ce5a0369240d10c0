"""Find and remove personal data: patterns first, then the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. A
word that shares its texts can disclose it just as well (a name always printed with one
phone number). Following information theory, a term t discloses an entity e as far as
knowing t removes the uncertainty about e:

    disclosure = log(p(t, e) / (p(t) * p(e))) / -log(p(e))

with probabilities counted over all texts of the corpus. It is 1 for a term that occurs
only with the entity and 0 for one that occurs independently of it. Wherever a term above
the threshold stands in a text with the entity, it is a span of its own, and the clean text
holds a placeholder instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.common import saved, table
from gridstage.operators.lookups import lookup_join

KINDS = ("email", "ip", "card", "phone")

# One pattern per kind. Possessive quantifiers keep the search linear on very long runs;
# a run is only tried from its start, or from where the previous match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these characters holds no match of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

# Characters on each side of an entity that tell its surroundings apart, and what a word is.
REACH = 120
TERM = r"[\p{L}][\p{L}\p{M}'’-]*+"
BLOCK = 256


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of payment cards: from the right, every second digit is doubled."""
    places = F.split(F.reverse(digits), "(?!$)")
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    values = F.transform(places, lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _accepted(kind: str, match: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    length = F.length(_digits(match))
    if kind == "card":
        return F.when(length.between(12, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return length.between(9, 15)
    return F.lit(True)


def _before(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each element what ``add`` makes of 0 and all elements before it."""
    step = lambda acc, x: F.struct(
        add(acc["sum"], x).alias("sum"), F.concat(acc["all"], F.array(acc["sum"])).alias("all")
    )
    start = F.struct(F.lit(0).cast("int").alias("sum"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(values, start, step)["all"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Name a value inside an expression, so that it is computed once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """``_before`` in blocks, so that long arrays aren't copied once per element."""

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), add))
        return F.flatten(F.zip_with(blocks, _before(totals, add), lambda b, o: F.transform(_before(b, add), lambda s: add(o, s))))

    def blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(values, at, BLOCK))

    return _let(_let(values, blocks), joined)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, match), in code points, end exclusive."""

    def spans(matches: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern), 1, F.size(matches)), lambda g: F.length(g))
        steps = F.zip_with(gaps, matches, lambda g, m: g + F.length(m))
        return _let(steps, lambda steps: F.zip_with(
            F.zip_with(running(steps, lambda a, b: a + b), steps, lambda before, step: before + step),
            matches,
            lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("match")),
        ))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def base_spans(text: Column, kind: str) -> Column:
    """Accepted matches of one kind as (start, rank of the kind, end, match)."""
    accepted = F.filter(located(text, PATTERNS[kind]), lambda s: _accepted(kind, s["match"]))
    entry = lambda s: F.struct(s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"], s["match"])
    return F.when(text.rlike(HINTS[kind]), F.transform(accepted, entry)).otherwise(no_spans())


def in_pieces(text: Column) -> Column:
    """A text in pieces of ``BLOCK`` characters, to take parts from with ``part_of``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def part_of(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end``, without reading all before them."""
    first = F.floor(start / BLOCK).cast("int")
    count = F.floor(end / BLOCK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(pieces, first + 1, count), ""), start - first * BLOCK + 1, end - start)


def surrounded(text: Column, found: Column) -> Column:
    """Every entity of a text with a hash of its surroundings."""

    def beside(pieces: Column, span: Column) -> Column:
        left = part_of(pieces, F.greatest(span["start"] - REACH, F.lit(0)), span["start"])
        right = part_of(pieces, span["end"], span["end"] + REACH)
        entity = F.when(span["kind"] >= KINDS.index("card"), _digits(span["match"])).otherwise(F.lower(span["match"]))
        return F.struct(entity.alias("entity"), F.xxhash64(left, right).alias("context"))

    return _let(in_pieces(text), lambda pieces: F.transform(found, lambda s: beside(pieces, s)))


def find_entities(documents: DataFrame) -> DataFrame:
    """(document, text, text_key, found): every input row with its pattern spans in order."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    rows = documents.select(F.struct("*").alias("document")).select("document", text.alias("text"))
    spans = F.array_sort(F.concat(*[base_spans(F.col("text"), k) for k in KINDS]))
    found = F.when(F.col("text").rlike("[0-9@]"), spans).otherwise(no_spans())
    return rows.select("document", "text", F.xxhash64("text").alias("text_key"), found.alias("found"))


def disclosing_terms(documents: DataFrame, threshold: float, min_contexts: int) -> DataFrame:
    """The words of each text that disclose an entity in it: (text_key, terms).

    A pair needs ``min_contexts`` texts with different surroundings of the entity as
    evidence, so copies of one text, in which every word goes with every entity, prove
    nothing. A term in more than total * (entity_texts / total) ** threshold texts cannot
    reach the threshold even if it stands in every text of the entity; such pairs are left
    out before they are counted.
    """
    rows = find_entities(documents.select("text")).where(F.size("found") > 0)
    rows = rows.select("text_key", "text", "found").withColumn("row", F.monotonically_increasing_id())
    beside = saved(
        rows.select("row", "text_key", F.explode(surrounded(F.col("text"), F.col("found"))).alias("b"))
        .groupBy("row", "text_key", "b.entity")
        .agg(F.xxhash64(F.array_sort(F.collect_set("b.context"))).alias("context"))
    )
    total = documents.count()
    information = F.log(F.lit(total) / F.col("entity_texts"))
    entities = saved(
        beside.groupBy("entity").agg(F.count("*").alias("entity_texts"), F.count_distinct("context").alias("contexts"))
        .where((F.col("contexts") >= min_contexts) & (information > 0))
        # A little above the bound, as powers are rounded.
        .select("entity", "entity_texts", (total * F.exp(-threshold * information) * (1 + 1e-9)).alias("most_texts"))
    )
    known = lookup_join(beside.select("text_key", "entity", "context"), entities, ["entity"], "inner")
    held = saved(known.groupBy("text_key").agg(F.collect_set(F.struct(*known.drop("text_key").columns)).alias("entities")))
    most = entities.agg(F.max("most_texts")).first()[0] or 0.0

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    counted = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("term_texts"))
    counted = saved(counted.where(F.col("term_texts").between(min_contexts, most)))
    keyed = texts.select(F.xxhash64("text").alias("text_key"), "text")
    within = lookup_join(keyed, held, ["text_key"], "inner").select("text_key", "entities", F.explode(words).alias("term"))
    pairs = (
        lookup_join(within, counted, ["term"], "inner")
        .select("text_key", "term", "term_texts", F.explode("entities").alias("e")).select("text_key", "term", "term_texts", "e.*")
        .where("term_texts <= most_texts")
    )
    gain = F.log(F.col("both") * total / (F.col("term_texts") * F.col("entity_texts")))
    disclosing = saved(
        pairs.groupBy("entity", "term", "term_texts", "entity_texts")
        .agg(F.count("*").alias("both"), F.count_distinct("context").alias("contexts"))
        .where((F.col("contexts") >= min_contexts) & (gain >= threshold * information))
        .select("entity", "term")
    )
    return (
        lookup_join(pairs.select("text_key", "entity", "term"), disclosing, ["entity", "term"], "inner")
        .groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    )


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with ``by`` of a span in place of each span, or of the first of a run of
    overlapping ones. Spans are in order of their start."""

    def put(pieces: Column, done: Column) -> Column:
        parts = F.zip_with(spans, done, lambda s, at: F.when(
            s["start"] >= at, F.concat(part_of(pieces, at, s["start"]), by(s))
        ).otherwise(""))
        rest = part_of(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    # Up to where the spans before each one reach.
    done = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, _let(F.struct(in_pieces(text).alias("pieces"), done.alias("done")), lambda x: put(x["pieces"], x["done"]))).otherwise(text)


def term_spans(text: Column, found: Column, terms: Column) -> Column:
    """Every occurrence of the terms in a text, outside the spans found by pattern."""
    # No term has this letter, so words that reach into a span are no terms any more.
    masked = replaced(text, found, lambda s: F.regexp_replace(s["match"], r"\p{L}", "\u01c2"))
    hits = F.filter(_let(masked, lambda m: located(m, TERM)), lambda t: F.array_contains(terms, F.lower(t["match"])))
    return F.transform(hits, lambda t: F.struct(
        t["start"], F.lit(len(KINDS)).alias("kind"), t["end"], F.lower(t["match"]).alias("match")
    ))


def find_private_spans(documents: DataFrame, threshold: float = 0.7, min_contexts: int = 3) -> DataFrame:
    """Personal data in each text, as (document, text, found, disclosed).

    ``document`` is the input row. Both lists hold (start, kind, end, match) in code points,
    ``found`` those of the patterns and ``disclosed`` the terms that give an entity away.
    Null text counts as empty; equal texts get equal spans; an empty table gives no rows.
    """
    terms = saved(disclosing_terms(documents, threshold, min_contexts))
    rows = lookup_join(find_entities(documents), terms, ["text_key"], "left")
    disclosed = F.when(F.col("terms").isNotNull(), term_spans(F.col("text"), F.col("found"), F.col("terms")))
    return rows.select("document", "text", "found", F.coalesce(disclosed, no_spans()).alias("disclosed"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def private_spans_of(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data found in every document."""
    spans = find_private_spans(table(spark, folder, "documents"))
    count = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    everything = F.array_sort(F.concat("found", "disclosed"))
    return spans.select(
        "document.doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
        _listed(everything).alias("spans"),
    )


def without_private_data(documents: DataFrame, **options: object) -> DataFrame:
    """The same rows and columns, with placeholders such as <EMAIL> for personal data.
    Texts without any stay as they are, null included."""
    rows = find_private_spans(documents, **options)
    spans = F.array_sort(F.concat("found", "disclosed"))
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in (*KINDS, "term")])
    clean = F.when(F.size(spans) > 0, replaced(F.col("text"), spans, lambda s: names[s["kind"]])).otherwise(F.col("document.text"))
    return rows.select("document", clean.alias("clean")).select(
        *[F.col("clean").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    )
