"""Personal data in texts: identifiers by pattern, and terms that give them away.

Removing an e-mail address does not help if the nickname in the same text stands
nowhere else. Following information-theoretic sanitisation (Sanchez & Batet,
2016), the corpus tells how strongly a term reveals an identifier: the
pointwise mutual information of the two, as a share of all the information
that the identifier holds. Terms above a first limit are generalised to a
placeholder, those above a second one are removed.

Everything here is a DataFrame operation; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.llm.shared import BROADCAST_ROWS, read_input, sized_broadcast, stored

# A match starts where no character that could begin it stands before, or where the last match ended. With
# possessive repeats this finds what the plain patterns find, in time that grows with the text alone.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
REMOVED, GENERALISED = "removed", "generalised"
PLACEHOLDERS = {**{kind: f"[{kind}]" for kind in KINDS}, REMOVED: "", GENERALISED: "[term]"}

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TERM = r"(?<!\p{L})\p{L}{3,}+"
#: Between two terms, tells that the second one begins a sentence, a line or a quotation.
_SENTENCE_END = r"""[.!?:;\n\r"'“”„«»()*#-]"""
#: Matches that are gathered together.
RUN = 128


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as an array of ``start``, ``end`` (code points) and ``value``."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def size(part: Column) -> Column:
        return F.length(part["gap"]) + F.length(part["value"])

    def follow(state: Column, part: Column) -> Column:
        end = state["at"] + size(part)
        span = F.struct((end - F.length(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def run(state: Column, some: Column) -> Column:
        spans = F.aggregate(some, F.struct(state["at"].alias("at"), none.alias("spans")), follow, lambda last: last["spans"])
        end = F.aggregate(some, state["at"], lambda at, part: at + size(part))
        return F.struct(end.alias("at"), F.array_append(state["runs"], spans).alias("runs"))

    def gather(found: Column) -> Column:
        # appending copies an array, so matches are gathered in short runs and these put together at the end
        starts = F.sequence(F.lit(0), F.floor(F.size(found) / RUN).cast("int"))
        runs = F.transform(starts, lambda k: F.slice(found, k * RUN + 1, F.lit(RUN)))
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("runs"))
        return F.flatten(F.aggregate(runs, first, run, lambda last: last["runs"]))

    # the last gap has no match after it; in an array of its own the list is made once and not for every run
    found = F.array(F.filter(parts, lambda part: part["value"].isNotNull()))
    return F.when(text.rlike(pattern), F.transform(found, gather)[0]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits is a multiple of ten."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """Identifiers in ``text`` as an array of ``kind``, ``start``, ``end`` and ``value``, by kind, then start.

    Matches of a kind are leftmost and don't overlap; those that fail the
    kind's test are dropped. Those of two kinds can overlap.
    """

    def of(kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))
        return F.transform(valid, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"], span["end"], span["value"]))

    return F.concat(*[of(kind) for kind in KINDS])


def personal_data(docs: DataFrame, generalise_at: float = 0.85, remove_at: float = 0.95) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash`` and ``spans``, an array of ``kind``,
    ``start`` and ``end`` (code points, end exclusive): first identifiers, by
    kind and start, then the terms that reveal them, by kind and start.

    A term of three letters or more occurs with all identifiers of its text. Its
    disclosure is 1 if it stands in no text without the identifier and 0 if it
    tells nothing. Rare words can stand beside an identifier by chance, so a
    revealing term must also look like a name: in some text with an identifier
    it has a capital inside a sentence, or it is part of an address. It is
    then listed at all its places in the texts with the identifier. Copies of a
    text count as one.
    Null and empty texts have no spans. Repeated rows have equal spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), text.alias("text"))
        .withColumn("found", identifiers(F.col("text")))
        .withColumn("text", F.when(F.size("found") > 0, F.col("text")))
    )
    holders = stored(found.filter("text is not null").select("text_hash", "text", "found").dropDuplicates(["text_hash"]))
    places = stored(_term_places(holders))
    kinds = _revealing(docs, holders, places, generalise_at, remove_at)
    own = F.transform("found", lambda x: F.struct(x["kind"], x["start"], x["end"]))
    # a term inside an identifier goes with it
    before = Window.partitionBy("text_hash").orderBy("start")
    more = (
        places.join(kinds, ["text_hash", "term"])
        .select("text_hash", "kind", "start", "end", F.lit(0).alias("covered"))
        .unionByName(holders.select("text_hash", F.inline(own)).withColumn("covered", F.col("end")))
        .withColumn("covers", F.max("covered").over(before))
        .filter("covered = 0 and covers < end")
        .groupBy("text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("more"))
    )
    return found.join(more, "text_hash", "left").select(
        "doc_id", "text_hash", F.when(F.col("more").isNull(), own).otherwise(F.concat(own, "more")).alias("spans")
    )


def _term_places(texts: DataFrame) -> DataFrame:
    """Where the terms of each text stand, and whether they have a capital inside a sentence there: ``text_hash``, ``term``, ``start``, ``end``, ``named``."""
    parts = F.arrays_zip(
        F.split("text", _TERM, -1).alias("gap"), F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)).alias("value")
    )
    named = F.col("part.value").rlike(r"^\p{Lu}") & ~F.col("part.gap").rlike(_SENTENCE_END)
    so_far = Window.partitionBy("text_hash").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        texts.select("text_hash", F.posexplode(parts).alias("at", "part"))
        .filter("part.value is not null")
        .select("text_hash", "at", _term_key(F.col("part.value")).alias("term"), F.length("part.gap").alias("gap"), F.length("part.value").alias("size"), named.alias("named"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
        .select("text_hash", "term", (F.col("end") - F.col("size")).alias("start"), "end", "named")
    )


def _term_key(value: Column) -> Column:
    return F.xxhash64(F.lower(value))


def _revealing(docs: DataFrame, holders: DataFrame, places: DataFrame, generalise_at: float, remove_at: float) -> DataFrame:
    """The terms of each text that give away one of its identifiers: ``text_hash``, ``term``, ``kind``."""
    value = F.when(F.col("x.kind") == "email", F.col("x.value")).otherwise(_digits(F.col("x.value")))
    whose = stored(
        holders.select("text_hash", F.explode("found").alias("x"))
        .select("text_hash", F.xxhash64("x.kind", F.lower(value)).alias("who"))
        .distinct()
    )
    # identifiers of the same texts are revealed by the same terms: a long list of addresses counts as one
    spread = whose.groupBy("who").agg(F.count("*").alias("seen"), F.bit_xor("text_hash").alias("texts"))
    groups = whose.join(spread, "who").select("text_hash", "texts", "seen").distinct()
    counts, total = _texts_with(docs, places)
    information = F.log(F.greatest(total / F.col("seen"), F.lit(2.0)))

    def disclosure(together: Column) -> Column:
        return 1 + F.log(together / F.col("n")) / information

    addresses = F.transform("found", lambda x: F.regexp_extract_all(F.substring_index(x["value"], "@", 1), F.lit(_TERM), F.lit(0)))
    in_addresses = holders.select(F.explode(F.flatten(addresses)).alias("term")).select(_term_key(F.col("term")).alias("term"))
    names = stored(places.filter("named").select("term").unionByName(in_addresses).distinct())

    # terms that stay below the limit even if they stand in all texts with the identifier are left out early
    pairs = stored(
        groups.join(places.join(sized_broadcast(names), "term", "left_semi").select("text_hash", "term").distinct(), "text_hash")
        .join(sized_broadcast(stored(counts)), "term")
        .filter(disclosure(F.least("seen", "n")) >= generalise_at)
    )
    key = ["texts", "seen", "term"]
    scored = pairs.groupBy(*key, "n").agg(F.count("*").alias("together")).select(*key, disclosure(F.col("together")).alias("disclosure"))
    kind = F.when(F.col("disclosure") >= remove_at, REMOVED).otherwise(GENERALISED)
    return pairs.join(scored.filter(F.col("disclosure") >= generalise_at), key).groupBy("text_hash", "term").agg(F.max(kind).alias("kind"))


def _texts_with(docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, int]:
    """In how many different texts each ``term`` of ``terms`` stands (``n``), and how many different texts there are."""
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    copies = stored(texts.groupBy("text_hash").agg(F.count("*").alias("copies")))
    keys = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)), _term_key))
    # each of n copies counts for one n-th of a text
    words = texts.join(sized_broadcast(copies.filter("copies > 1")), "text_hash", "left").select(
        F.explode(keys).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part")
    )
    known = stored(terms.select("term").distinct())
    if known.count() <= BROADCAST_ROWS:  # more terms are cheaper to count than to look up
        words = words.join(F.broadcast(known), "term", "left_semi")
    return words.groupBy("term").agg(F.round(F.sum("part")).alias("n")), copies.count()


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with placeholders for personal data in ``text``; all other columns stay.

    Overlapping spans share the first one's placeholder. A null text stays null.
    """
    spans = stored(personal_data(docs).filter(F.size("spans") > 0).select("text_hash", "spans").dropDuplicates(["text_hash"]))
    marks = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])
    text = F.col("row.text")

    def cut(state: Column, span: Column) -> Column:
        kept = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), marks[span["kind"]])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.array_append(state["parts"], kept)).otherwise(state["parts"]).alias("parts"),
        )

    ordered = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cleaned = F.aggregate(
        ordered,
        first,
        cut,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
    # most texts hold nothing personal, so few spans travel to the documents
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_ROWS
    return (
        docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
        .join(F.broadcast(spans) if few else spans.hint("merge"), "text_hash", "left")
        .select(F.col("row").withField("text", F.when(F.col("spans").isNull(), text).otherwise(cleaned)).alias("row"))
        .select("row.*")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in every document."""
    found = personal_data(read_input(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of(*KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
