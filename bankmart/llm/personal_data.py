"""Personal data and the words that give it away, with DataFrame functions only.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Removing
those is not enough if a word next to them hardly occurs anywhere else: who knows
the word can guess the entity.  Co-occurrence in the whole corpus measures this.
The disclosure of a word about an entity is their pointwise mutual information as a
share of the entity's own information, 1 for a word that never occurs without it.
Words above one limit are generalised, above a higher one removed.  Most values are used
once or twice, so the groups that they belong to are protected as well: a mail domain, a
network, a card issuer, an area code.  A name that always stands beside addresses of one
firm gives the firm away, however often each address is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed

SPACE, NOT_SPACE = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
#: Kinds of entities in the order in which spans with the same start are listed. The possessive
#: forms match the same text as plain ones, without backtracking over long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKS = {"email": "@", "phone": "+"}
KINDS = [*PATTERNS, "generalised", "removed"]
#: Words on either side of an entity that are its context.
NEAR = 5
#: Disclosure from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
#: Contexts that a word and an entity must share; copies of a context count once.
LEAST_CONTEXTS = 3


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number pass its check digit."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    count = F.length(_digits(value))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(value)).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: Column) -> Column:
    """Every match of a pattern, from the left and without overlap, as ``start, end, value`` in code points.

    The text between the matches tells where they start.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")), place)["spans"]
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def _entities(text: Column) -> Column:
    """All entities of a text as ``start, rank, end, value``; ``rank`` is the place in ``KINDS``."""
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,value:string>>")

    def of_kind(kind: str) -> Column:
        valid = F.filter(matches(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))
        rank = F.lit(KINDS.index(kind)).alias("rank")
        spans = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), rank, s["end"].alias("end"), s["value"].alias("value")))
        return F.when(F.contains(text, F.lit(MARKS[kind])) if kind in MARKS else text.rlike("[0-9]"), spans).otherwise(none)

    return F.array_sort(F.concat(*map(of_kind, PATTERNS)))


def _group(rank: Column, value: Column) -> Column:
    """The group of an entity: its mail domain, network, card issuer or area. No entity's own value ends in ``*``."""
    digits = _digits(value)
    groups = {
        "email": F.substring_index(lowered(value), "@", -1),
        "ip": F.substring_index(value, ".", 3),
        "card": F.substring(digits, 1, 6),
        "phone": F.substring(digits, 1, 6),
    }
    return F.concat(F.get(F.array(*[groups[k] for k in PATTERNS]), rank), F.lit("*"))


def _words(part: Column) -> Column:
    return F.filter(F.split(lowered(part), f"{SPACE}+"), lambda w: F.length(w) > 0)


def _context() -> Column:
    """The words on either side of entity ``e`` in ``text``."""
    before = _words(F.substring(F.col("text"), F.greatest(F.col("e.start") - 199, F.lit(1)).cast("int"), F.least(F.col("e.start"), F.lit(200)).cast("int")))
    after = _words(F.substring(F.col("text"), (F.col("e.end") + 1).cast("int"), F.lit(200)))
    return F.concat(F.slice(F.reverse(before), 1, NEAR), F.slice(after, 1, NEAR))


def _telling_words(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``rank, value, word, removed``: the words that give an entity or its group away."""
    windows = found.select("text", F.explode("entities").alias("e")).select("e.rank", "e.value", _context().alias("near"))
    windows = windows.select("rank", F.explode(F.array("value", _group(F.col("rank"), F.col("value")))).alias("value"), "near")
    windows = checkpointed(windows.groupBy("rank", "value", "near").agg(F.count(F.lit(1)).alias("copies")))
    shared = windows.select("rank", "value", "near", "copies", F.explode(F.array_distinct("near")).alias("word"))
    # words that meet an entity in independent contexts have ever new words around them; in edited copies those repeat
    support = (
        shared.withColumn("other", F.explode("near"))
        .where("other <> word")
        .groupBy("rank", "value", "word")
        .agg(F.approx_count_distinct("other").alias("others"), F.count(F.lit(1)).alias("all_others"))
        .where("others >= 0.5 * all_others")
    )
    together = shared.groupBy("rank", "value", "word").agg(F.count(F.lit(1)).alias("contexts"), F.sum("copies").alias("together"))
    candidates = checkpointed(together.where(F.col("contexts") >= LEAST_CONTEXTS).join(support.select("rank", "value", "word"), ["rank", "value", "word"]))
    # rarer words cannot be candidates
    counts = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = checkpointed(counts.where(F.col("n") >= LEAST_CONTEXTS))
    total = docs.agg(F.sum(F.regexp_count("text", F.lit(f"{NOT_SPACE}+")))).first()[0] or 1
    entities = windows.groupBy("rank", "value").agg(F.sum("copies").alias("entity_n"))
    measured = candidates.join(counts, "word").join(entities, ["rank", "value"])
    information = F.log2(F.lit(total) / F.col("entity_n"))
    mutual = F.log2(F.col("together") * F.lit(total) / (F.col("n").cast("double") * F.col("entity_n")))
    disclosure = mutual / information
    return measured.where(disclosure >= GENERALISE).select("rank", "value", "word", (disclosure >= REMOVE).alias("removed"))


def find_personal_data(docs: DataFrame, spans_column: str = "spans") -> DataFrame:
    """``docs`` with ``spans_column``: sorted ``start, rank, end`` of all entities and telling words.

    ``docs`` needs ``doc_id`` and ``text``; all its rows and columns are returned, but
    for an earlier one of the same name as ``spans_column``.
    A NULL or empty text has no spans.  Telling words are marked in the documents
    that hold the entity they give away; those of a group, where they stand beside one of its entities.  Needs ``spark.checkpoint.dir``.
    """
    text = F.coalesce("text", F.lit(""))
    found = checkpointed(
        docs.select("doc_id", "text").where(text.rlike("[0-9@]")).withColumn("entities", _entities(text)).where(F.size("entities") > 0).distinct()
    )
    telling = checkpointed(_telling_words(found, docs))
    each = found.select("doc_id", "text", F.explode("entities").alias("e"))
    by_value = each.select("doc_id", "e.rank", "e.value").join(telling, ["rank", "value"])
    # a group can have many telling words, so a document looks only for those beside its own entities
    beside = each.select("doc_id", "e.rank", _group(F.col("e.rank"), F.col("e.value")).alias("value"), F.explode(F.array_distinct(_context())).alias("word"))
    held = by_value.unionByName(beside.join(telling, ["rank", "value", "word"]))
    escaped = F.concat(F.lit(r"\Q"), F.replace("word", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    listed = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, escaped))), "|")
    words = held.groupBy("doc_id").agg(listed(F.col("removed")).alias("remove"), listed(~F.col("removed")).alias("general"))
    more = found.join(words.withColumnRenamed("doc_id", "_held_by"), F.col("doc_id").eqNullSafe(F.col("_held_by")), "left")
    ranked = lambda s, rank: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"))
    parts = [F.transform("entities", lambda s: ranked(s, s["rank"]))]
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")

    def telling_spans(column: str, kind: str) -> Column:
        alone = F.concat(F.lit(f"(?i)(?<!{NOT_SPACE})(?:"), F.col(column), F.lit(f")(?!{NOT_SPACE})"))
        return F.when(F.length(column) > 0, F.transform(matches(F.col("text"), alone), lambda s: ranked(s, F.lit(KINDS.index(kind))))).otherwise(none)

    parts += [telling_spans("general", "generalised"), telling_spans("remove", "removed")]
    spans = more.select(F.col("doc_id").alias("_found_id"), F.xxhash64("text").alias("_found_digest"), F.array_sort(F.concat(*parts)).alias("_found"))
    docs = docs.drop(spans_column)
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col("_own_digest") == F.col("_found_digest"))
    # the digest lets a caller that needs no text join without it
    joined = docs.withColumn("_own_digest", F.xxhash64("text")).join(spans, same, "left")
    return joined.select(*docs.columns, F.coalesce("_found", none).alias(spans_column))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with entities in ``text`` replaced by their kind, telling words by ``[WORD]`` or by nothing."""
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in PATTERNS], F.lit("[WORD]"), F.lit(""))

    def write(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        overlaps = span["start"] < done["at"]
        text = F.when(overlaps, done["text"]).otherwise(F.concat(done["text"], between, F.get(labels, span["rank"])))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    masked = F.when(F.size("_masked") > 0, F.aggregate("_masked", start, write, rest)).otherwise(F.col("text"))
    return find_personal_data(docs, "_masked").withColumn("text", masked).select(*docs.columns)


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind, and the spans as text."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
