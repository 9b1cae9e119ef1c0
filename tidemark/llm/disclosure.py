"""Personal data in texts, and words that give it away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bloom import Blocks
from tidemark.llm.spans import as_text, digest, of_kinds
from tidemark.llm.tables import read_table, written

KINDS = ("email", "ip", "card", "phone")
#: Patterns whose matches are candidates. Possessive quantifiers keep them linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: How a word that gives away a protected value is called, and the least disclosure for it. At 0.9, a
#: value that one text in 100,000 has is in a third of the texts with the word.
REMOVED, GENERALISED = ("reveals", 0.95), ("hints", 0.9)
CONTEXTS = 3
#: Characters on each side of a value that tell one surrounding from another.
REACH = 60
#: Long lists and texts are walked in parts of this many elements and characters.
PART, CHUNK = 128, 2048
_WORD = r"[^\p{L}\p{N}]+"
#: Characters of the shortest word that can give a value away.
SHORTEST = 2


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """Is a candidate of this kind personal data?"""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, although ``use`` needs it in many places."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _chunks(text: Column) -> Column:
    """A text in pieces of equal length, so that a part of it is found without reading all before it."""
    number = F.sequence(F.lit(0), F.floor(F.length(text) / CHUNK).cast("int"))
    return F.transform(number, lambda i: F.substring(text, i * CHUNK + 1, F.lit(CHUNK)))


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in chunks."""
    first = F.floor(start / CHUNK).cast("int")
    touched = F.array_join(F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
    return F.substring(touched, start - first * CHUNK + 1, end - start)


def _places(kind: str, rank: int, text: Column, found: Column, pattern: Column) -> Column:
    """Spans of all matches, from the lengths of the matches and of what lies between them.

    Lengths are summed in parts first, so that a match adds up the parts before it and not
    all matches before it.
    """
    def place(lists: Column) -> Column:
        def one(match: Column, i: Column) -> Column:
            part = F.floor(i / PART).cast("int")
            start = (F.get(lists["before"], part) + _sum(F.slice(lists["steps"], part * PART + 1, i % PART))
                     + F.get(lists["gaps"], i))
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
                            F.lit(kind).alias("kind"), match.alias("value"))
        return F.transform(lists["found"], one)

    def add_up(lists: Column) -> Column:
        number = F.sequence(F.lit(0), F.floor(F.size(lists["found"]) / PART).cast("int"))
        sums = F.transform(number, lambda part: _sum(F.slice(lists["steps"], part * PART + 1, PART)))
        before = _let(sums, lambda parts: F.transform(parts, lambda _, part: _sum(F.slice(parts, 1, part))))
        return F.struct(*(lists[name].alias(name) for name in ("found", "gaps", "steps")), before.alias("before"))

    def measure(lists: Column) -> Column:
        steps = F.zip_with(lists["gaps"], lists["found"], lambda gap, match: gap + F.coalesce(F.length(match), F.lit(0)))
        return F.struct(lists["found"].alias("found"), lists["gaps"].alias("gaps"), steps.alias("steps"))

    lists = F.struct(found.alias("found"), F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gaps"))
    return F.when(F.size(found) > 0, _let(lists, lambda x: _let(measure(x), lambda y: _let(add_up(y), place))))


def _with_spans(documents: DataFrame, text: str, patterns: dict[str, Column]) -> DataFrame:
    """``documents`` with the column ``_spans`` of the matches that hold, in order."""
    body = F.col(text)
    for kind, pattern in patterns.items():
        found = F.regexp_extract_all(body, pattern, F.lit(0))
        if kind in NEEDED:
            found = F.when(F.contains(body, F.lit(NEEDED[kind])), found)
        documents = documents.withColumn(f"_{kind}", found)
    for rank, (kind, pattern) in enumerate(patterns.items()):
        documents = documents.withColumn(f"_{kind}", _places(kind, rank, body, F.col(f"_{kind}"), pattern))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    valid = lambda kind: lambda span: _holds(kind, span["value"])
    spans = [F.filter(F.coalesce(F.col(f"_{kind}"), empty), valid(kind)) for kind in patterns]
    return documents.withColumn("_spans", F.array_sort(F.concat(*spans))).drop(*(f"_{kind}" for kind in patterns))


def _literals() -> dict[str, Column]:
    return {kind: F.lit(PATTERNS[kind]) for kind in KINDS}


def revealing_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """Words that give away personal data, with their ``disclosure`` from 0 to 1.

    For a protected value and a word in the same texts, disclosure is their pointwise mutual
    information over the corpus as a share of the value's own information: 1 if the word comes
    only with the value, 0 if it comes anywhere. Different texts are counted, and whole ones: a name
    at the head of a letter is tied to the number in its footer. Words that come with a value in
    fewer than ``CONTEXTS`` different surroundings of the value say nothing about it, so copies of
    one text do not make its words suspicious. Words that cannot reach the least disclosure that
    counts may be left out.
    """
    none = documents.select(F.lit("").alias("word"), F.lit(0.0).alias("disclosure")).limit(0)
    texts = documents.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    located = _with_spans(texts, "text", _literals()).where(F.size("_spans") > 0)

    def surrounded(chunks: Column) -> Column:
        before = lambda span: _cut(chunks, F.greatest(span["start"] - REACH, F.lit(0)), span["start"])
        after = lambda span: _cut(chunks, span["end"], span["end"] + REACH)
        return F.transform("_spans", lambda span: F.struct(F.xxhash64(span["value"]).alias("value"),
                                                           F.xxhash64(before(span), after(span)).alias("context")))
    values = written(located.select(F.xxhash64("text").alias("text_key"), F.explode(_let(_chunks(F.col("text")), surrounded)).alias("found"))
                     .select("text_key", "found.*").distinct(), "protected-values")
    # Only a value in several surroundings can tie a word to itself, which leaves few texts to split.
    known = values.groupBy("value").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("text_key").alias("n_value"))
    known = values.groupBy("text_key", "value").agg(F.min("context").alias("context")).join(
        known.where(F.col("contexts") >= CONTEXTS).drop("contexts"), "value")
    known = written(known, "values-in-surroundings")
    most = known.agg(F.max("n_value")).first()[0]
    if most is None:
        return none
    copies = written(texts.groupBy(F.xxhash64("text").alias("text_key")).count(), "text-counts")
    total = copies.count()
    share = lambda n: F.col(n) / F.lit(float(total))
    told = F.log(share("n_both") / (share("n_value") * share("n_word"))) / F.nullif(-F.log(share("n_value")), F.lit(0.0))
    holding = known.select("text_key").distinct()
    split = F.array_distinct(F.split(F.lower("text"), _WORD))
    words = written(texts.select(F.xxhash64("text").alias("text_key"), "text").where(Blocks(holding, "text_key").may_have(F.col("text_key")))
                    .select("text_key", F.transform(F.filter(split, lambda w: F.length(w) >= SHORTEST), lambda w: F.xxhash64(w)).alias("words"))
                    .join(holding, "text_key", "left_semi").dropDuplicates(["text_key"]), "words-with-values")
    # A word in more texts than this tells less about any value than what counts, so it is left out at once.
    limit = most ** GENERALISED[1] * total ** (1 - GENERALISED[1]) + 1
    able = written(words.select(F.explode("words").alias("key")).groupBy("key").agg(F.count("*").alias("n_word"))
                   .where(F.col("n_word").between(CONTEXTS, limit)), "words-that-can-tell")
    may_tell = Blocks(able.select("key"), "key")
    pairs = (words.select("text_key", F.explode("words").alias("key")).where(may_tell.may_have(F.col("key"))).join(known, "text_key")
             .groupBy("value", "key", "n_value", "context").count()
             .groupBy("value", "key", "n_value").agg(F.count("*").alias("contexts"), F.sum("count").alias("n_both")))
    # So far a word is counted only in texts with such values. In all texts it can only tell less.
    pairs = written(pairs.where(F.col("contexts") >= CONTEXTS).join(able, "key").where(told >= GENERALISED[1] - 1e-9)
                    .drop("contexts", "n_word"), "words-and-values")
    if pairs.isEmpty():
        return none
    # Words of texts that occur once are summed within a task; only those of copies are kept apart by text.
    copied = F.when(Blocks(copies.where("count > 1"), "text_key").may_have(F.col("text_key")), F.col("text_key"))
    seen = (_words(texts, pairs.select("key").distinct()).groupBy("word", copied.alias("copy")).count()
            .groupBy("word").agg(F.sum(F.when(F.col("copy").isNull(), F.col("count")).otherwise(1)).alias("n_word")))
    return pairs.join(seen.withColumn("key", F.xxhash64("word")), "key").groupBy("word").agg(F.max(told).alias("disclosure"))


def _words(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text_key`` and ``word`` for the different words of each text that may be wanted ones."""
    words = F.explode(F.array_distinct(F.split(F.lower("text"), _WORD)))
    return (texts.select(F.xxhash64("text").alias("text_key"), words.alias("word"))
            .where(Blocks(wanted, "key").may_have(F.xxhash64("word"))))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``spans`` of personal data and of words that give it away.

    Kinds are ``email``, ``ip``, ``card`` (14 to 19 digits with a right check digit) and
    ``phone`` (10 to 15 digits after a plus), then ``reveals`` for words whose disclosure is at
    least 0.95 and ``hints`` from 0.9 (see ``revealing_words``), wherever they stand. Spans are in
    order of start and kind and may overlap between kinds. Null and empty texts have none.
    Repeated rows get equal results, and an empty table gives an empty one. Texts are searched
    whole, in time that grows little faster than their length. A column of the input called
    ``spans`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "spans"]
    words = written(revealing_words(documents, text).where(F.col("disclosure") >= GENERALISED[1]), "revealing-words")
    patterns = _literals()
    if words.isEmpty():
        located = _with_spans(documents.select(*kept), text, patterns)
    else:
        per_text = _words(documents.select(F.col(text).alias("text")), words.select(F.xxhash64("word").alias("key"))).distinct()
        split = {kind: F.array_join(F.collect_list(F.when((F.col("disclosure") >= REMOVED[1]) == (kind == REMOVED[0]), F.col("word"))), "|")
                 for kind in (REMOVED[0], GENERALISED[0])}
        per_text = written(per_text.join(words, "word").groupBy("text_key").agg(
            *(value.alias(f"_{kind}_words") for kind, value in split.items())), "texts-with-revealing-words")
        concerned = Blocks(per_text, "text_key").may_have(F.xxhash64(text))
        plain = documents.select(*kept, F.lit("").alias("_reveals_words"), F.lit("").alias("_hints_words"))
        told = (documents.select(*kept, F.xxhash64(text).alias("_text_key")).where(concerned)
                .join(per_text.withColumnRenamed("text_key", "_text_key"), "_text_key", "left").drop("_text_key"))
        for kind in split:
            # A word list becomes a pattern; an empty one a pattern that never matches.
            patterns[kind] = F.when(F.col(f"_{kind}_words") == "", F.lit(r"(?!)")).otherwise(F.concat(
                F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.coalesce(f"_{kind}_words", F.lit("(?!)")), F.lit(r")(?![\p{L}\p{N}])")))
        located = _with_spans(plain.where(~F.coalesce(concerned, F.lit(False))).unionByName(told), text, patterns)
    return located.select(*kept, F.transform("_spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Words that reveal are removed. Those that hint at a value are generalised to what they are: a
    number, a name or another word.
    """
    def replaced(both: Column) -> Column:
        chunks, ends, parts = both["chunks"], both["ends"], both["parts"]

        def one(span: Column, i: Column) -> Column:
            """What stands between the spans before this one and its end, or nothing if one of them covers its start."""
            part = F.floor(i / PART).cast("int")
            covered = F.greatest(F.lit(0), F.array_max(F.slice(parts, 1, part)), F.array_max(F.slice(ends, part * PART + 1, i % PART)))
            word = _cut(chunks, span["start"], span["end"])
            general = F.when(word.rlike(r"^\p{N}+$"), "[NUMBER]").when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
            sign = F.when(span["kind"] == REMOVED[0], "").when(span["kind"] == GENERALISED[0], general).otherwise(
                F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            return _let(covered, lambda at: F.when(span["start"] >= at, F.concat(_cut(chunks, at, span["start"]), sign)).otherwise(""))
        return F.concat(F.array_join(F.transform(both["spans"], one), ""), _cut(chunks, F.array_max(ends), both["length"]))

    def measured(both: Column) -> Column:
        number = F.sequence(F.lit(0), F.floor(F.size(both["ends"]) / PART).cast("int"))
        parts = F.transform(number, lambda part: F.array_max(F.slice(both["ends"], part * PART + 1, PART)))
        return F.struct(*(both[name].alias(name) for name in ("chunks", "spans", "length", "ends")), parts.alias("parts"))

    both = F.struct(_chunks(text).alias("chunks"), spans.alias("spans"), F.length(text).alias("length"), spans["end"].alias("ends"))
    return F.when(F.size(spans) > 0, _let(both, lambda x: _let(measured(x), replaced))).otherwise(text)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four kinds, their digest, and all spans."""
    spans = F.col("spans")
    return find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        digest(spans, *KINDS).alias("base_sha256"), as_text(spans).alias("spans"))


def redact_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without personal data in their texts; ``n_chars`` follows where there is one."""
    columns = {c: F.col(f"`{c}`") for c in documents.columns}
    redacted = find_personal_data(documents).withColumn("text", redact(F.col("text"), F.col("spans")))
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(dict(documents.dtypes)["n_chars"]).alias("n_chars")
    return redacted.select(*columns.values())
