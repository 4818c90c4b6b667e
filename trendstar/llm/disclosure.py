"""Personal data, and the terms that give it away.

Emails, addresses of machines, card and phone numbers are found by their form.
Each value found is a protected entity.  The words of its documents are
compared with the whole corpus: the pointwise mutual information of a word and
an entity says how much of the entity's own information the word reveals.  A
word that reveals more than the allowed share is replaced in every document
that names the entity.  Copies of one text count once.  Few documents say little
about an entity, so what it shares with others (mailbox, domain, first digits)
is protected alike, and a rare word that stands in its mailbox or domain reveals
it wherever it occurs.

Everything is a column expression or a join; no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.session import stored
from trendstar.tables import read_table

#: Patterns by kind.  Possessive quantifiers and the look-behind keep long runs
#: of letters or digits linear; they match what the plain forms match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Signs without which a kind cannot occur.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Share of an entity's information that a word may reveal.
DISCLOSED_SHARE = 0.8
#: Different texts in which a word and an entity must meet, if the entity is in so many documents.
CONTEXTS = 3
#: Texts are told apart by the least hashes of their runs of words.
RUN_WORDS, RUNS = 4, 16
#: Share of these runs that no other text of the entity may have.
OWN_SHARE = 0.25
SPAN = "array<struct<kind:string,start:int,end:int,hit:string>>"


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """Spans of all matches, with the gaps between them giving their places in code points."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))

    def follow(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["hit"].alias("hit"))
        more = F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        return F.when(part["hit"].isNull(), state).otherwise(more)

    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(parts, start, follow, lambda state: state["spans"])


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""

    def add(state: Column, sign: Column) -> Column:
        value = sign.cast("int") * F.when(state["twice"], 2).otherwise(1)
        return F.struct((state["sum"] + value - F.when(value > 9, 9).otherwise(0)).alias("sum"), (~state["twice"]).alias("twice"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("twice"))
    return F.aggregate(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), start, add, lambda s: s["sum"] % 10 == 0)


VALID = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda hit: F.length(_digits(hit)).between(16, 19) & _luhn(_digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(8, 15),
}


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: VALID[kind](span["hit"])


def personal_data(text: Column) -> Column:
    """Spans (kind, start, end, hit) of personal data by form, by kind and place."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.filter(matches(text, F.lit(pattern), kind), _valid(kind))
        there = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9][ -]?[0-9]")
        found.append(F.when(there, spans).otherwise(F.array().cast(SPAN)))
    return F.concat(*found)


def _row_key() -> Column:
    """Tells documents apart; repeated rows share a key and its result."""
    return F.struct(F.col("row.doc_id").cast("string").alias("id"), F.xxhash64("text").alias("a"), F.hash("text").alias("b"))


def _text_key() -> Column:
    return F.concat_ws(":", F.lit("text"), F.xxhash64("text"), F.hash("text"))


def _entities() -> Column:
    """Names of the entities of ``spans`` and of the parts they share with others."""

    def names(span: Column) -> Column:
        kind, hit = span["kind"], span["hit"]
        digits = _digits(hit)
        part = (
            F.when(kind == "email", F.array(F.concat(F.lit("mailbox:"), F.substring_index(hit, "@", 1)), F.concat(F.lit("domain:"), F.lower(F.substring_index(hit, "@", -1)))))
            .when(kind == "ip", F.array(F.concat(F.lit("network:"), F.substring_index(hit, ".", 3))))
            .when(kind == "card", F.array(F.concat(F.lit("issuer:"), F.substring(digits, 1, 6))))
            .otherwise(F.array(F.concat(F.lit("exchange:"), F.substring(digits, F.lit(1), F.length(digits) - 4))))
        )
        return F.concat(F.array(F.concat_ws(":", kind, hit)), part)

    return F.array_distinct(F.flatten(F.transform("spans", names)))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"\P{L}+"), "")


def _runs(words: Column) -> Column:
    """The least hashes of the runs of words of a text."""
    last = F.greatest(F.size(words) - RUN_WORDS, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(F.slice(words, at + 1, RUN_WORDS)))
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, RUNS)


def disclosing_terms(found: DataFrame, disclosed_share: float = DISCLOSED_SHARE, contexts: int = CONTEXTS) -> DataFrame:
    """(entity, term) pairs where the term reveals the entity.

    ``found`` has ``text`` and ``spans`` of every document.  The information of
    an entity is -log2 of the share of documents that name it.  A term reveals
    it if their pointwise mutual information reaches ``disclosed_share`` of it.
    Parts that entities share count as entities.
    """
    total = found.count()
    plain = F.regexp_replace(sanitised(F.col("text"), F.col("spans")), r"\[(?:EMAIL|IP|CARD|PHONE)\]", " ")
    named = found.where(F.size("spans") > 0).select(_text_key().alias("key"), _entities().alias("entities"), _words(plain).alias("words"))
    named = named.select("key", "entities", F.array_distinct("words").alias("terms"), _runs(F.col("words")).alias("runs"))
    texts = named.groupBy("key").agg(*[F.first(c).alias(c) for c in ("entities", "terms", "runs")], F.count("*").alias("copies"))
    texts = stored(texts, "entity_texts")

    naming = texts.select("key", "copies", F.explode("entities").alias("entity"))
    counts = naming.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count("*").alias("texts"))
    # No term in more documents than ``most`` can reveal the entity.
    most = F.col("with_entity") * F.pow(F.lit(float(total)) / F.col("with_entity"), F.lit(1 - disclosed_share))
    naming = stored(naming.join(counts.where(F.col("with_entity") < total), "entity").withColumn("most", most + 1e-6), "entity_names")
    several = naming.where(F.col("texts") >= contexts).select("key", "entity", "with_entity", "most")

    runs = several.join(texts.select("key", F.size("runs").alias("n"), F.explode("runs").alias("run")), "key")
    own = runs.groupBy("entity", "run").agg(F.min("key").alias("key"), F.max("key").alias("other"), F.max("n").alias("n")).where("key = other")
    different = own.groupBy("entity", "key").agg((F.count("*") >= OWN_SHARE * F.max("n")).alias("different"))
    several = several.join(different, ["entity", "key"], "left")

    limit = naming.agg(F.max("most")).first()[0] or 0.0
    words = found.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    term_counts = words.groupBy("term").agg(F.count("*").alias("with_term")).where(F.col("with_term") <= limit)
    terms = stored(texts.select("key", "copies", F.explode("terms").alias("term")).join(term_counts, "term"), "entity_terms")

    def revealing(met: DataFrame, different: Column) -> DataFrame:
        together = met.where(F.col("with_term") <= F.col("most")).groupBy("entity", "term", "with_term", "with_entity")
        together = together.agg(F.sum("copies").alias("both"), F.count_if(different).alias("different"))
        information = F.log2(F.lit(float(total)) / F.col("with_entity"))
        shared = F.log2(F.lit(float(total)) * F.col("both") / (F.col("with_term") * F.col("with_entity")))
        return together.where(shared >= disclosed_share * information)

    beside = revealing(terms.join(several, "key"), F.col("different")).where(F.col("different") >= contexts)
    spelt = naming.where("entity like 'email:%'").drop("copies").withColumn("term", F.explode(F.array_distinct(_words(F.substring("entity", 7, 1 << 30)))))
    within = revealing(terms.join(spelt, ["key", "term"]), F.lit(True))
    return beside.select("entity", "term").union(within.select("entity", "term")).distinct()


def private_spans(documents: DataFrame) -> DataFrame:
    """(row, text, spans) of every row: personal data by form, then disclosing terms (kind ``term``).

    ``row`` holds the document's own columns; ``text`` is empty where it was
    null.  Spans are in code points, end exclusive, by kind and then place.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = rows.withColumn("spans", personal_data(F.col("text")))
    terms = disclosing_terms(found)
    own = (
        found.where(F.size("spans") > 0)
        .select(_row_key().alias("key"), F.explode(_entities()).alias("entity"))
        .join(terms, "entity")
        .groupBy("key")
        .agg(F.concat_ws("|", F.array_sort(F.collect_set("term"))).alias("terms"))
    )
    given = found.withColumn("key", _row_key()).join(stored(own, "document_terms"), "key", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    extra = F.when(F.col("terms").isNotNull(), matches(F.col("text"), pattern, "term")).otherwise(F.array().cast(SPAN))
    inside = lambda term: F.exists("spans", lambda s: (s["start"] <= term["start"]) & (term["end"] <= s["end"]))
    return given.select("row", "text", F.concat("spans", F.filter(extra, lambda term: ~inside(term))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind, as in ``[EMAIL]``; overlapping spans become one."""

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["out"]).otherwise(out).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("_"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, replace, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text) - s["at"])))


def sanitise_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and disclosing terms replaced in ``text``.

    All columns stay; ``n_chars``, if there, is the new length.  A null text
    stays null.
    """
    found = private_spans(documents)
    new = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(sanitised(F.col("text"), F.col("spans")))
    clean = found.select(*[new.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns])
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def document_privacy(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and of disclosing terms in every document."""
    found = private_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id",
        *map(count, PATTERNS),
        F.sha2(place(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        place(F.col("spans")).alias("spans"),
    )
