"""Credentials in texts, told apart from published examples by who else owns them.

Patterns find candidates. Each candidate's value is then counted over the whole corpus: a value
that many owners have in their repositories was copied from some manual, while one that stays
with a single owner looks live. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored

#: Kind, pattern, group that holds the value, and the value's least length. A ``token`` is any
#: long mixed string; it counts only if no other kind covers it and it looks live.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
    ("token", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
NAMES = [k[0] for k in KINDS]
BASE = 3                # the first kinds count whoever owns the value
WIDELY = 3              # owners from which on a value is a copied example

PART = 4096             # characters of the pieces in which a text is cut up

_SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: bigint>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums_before(numbers: Column, block: int = 256) -> Column:
    """The sum of all earlier numbers at each place of an array, and the total at its end.

    Sums are first taken within blocks, as a list that grows by one is copied every time.
    """
    def sums(xs: Column) -> Column:
        return F.aggregate(xs, F.array(F.lit(0).cast("long")), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda i: sums(F.slice(numbers, i, block)))
    return _let(blocks, lambda own: _let(sums(F.transform(own, lambda b: F.element_at(b, -1))), lambda before: F.concat(
        F.flatten(F.transform(own, lambda b, i: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + F.get(before, i)))),
        F.array(F.element_at(before, -1)))))


def _matches(text: Column, kind: int) -> Column:
    """Spans of one kind: the lengths of the matches and of what lies between them add up."""
    _, pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value")),
                        lambda x: F.struct(F.char_length(x["gap"]).cast("long").alias("gap"),
                                           F.coalesce(F.char_length(x["whole"]), F.lit(0)).cast("long").alias("size"),
                                           F.when(F.char_length(x["value"]) >= least, F.xxhash64(x["value"])).alias("value")))

    def spans(found: Column) -> Column:
        ends = _sums_before(F.transform(found, lambda x: x["gap"] + x["size"]))
        every = _let(ends, lambda ends: F.transform(found, lambda x, i: F.struct(
            (F.get(ends, i) + x["gap"]).alias("start"), F.lit(kind).alias("kind"), F.get(ends, i + 1).alias("end"),
            x["value"].alias("value"))))
        return F.filter(every, lambda s: s["value"].isNotNull())

    return F.when(F.size(whole) > 0, _let(found, spans).cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def candidates(text: Column) -> Column:
    """All spans in a text by start, then kind: start and end (exclusive) in code points, the
    kind's number and a hash of the value. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, k) for k in range(len(KINDS))]))


def _key(spans: Column) -> Column:
    return F.sha2(F.to_json(spans), 256)


def _key_or_none(spans: Column) -> Column:
    """The key of a list; for an empty one a value that matches none and spreads the rows."""
    return F.when(F.size(spans) > 0, _key(spans)).otherwise(F.xxhash64("doc_id").cast("string"))


def judge(found: DataFrame) -> DataFrame:
    """(key, spans) for every distinct list of candidates in ``found``.

    ``found`` has spans, repository and owner. Each judged span also tells owners, repositories
    and live. Spans of kind ``token`` stay only if they are live and stand outside all others; a
    list of which nothing stays has no row. ``covered`` is how far earlier spans reach.
    """
    every = found.where(F.size("spans") > 0)
    values = every.select(F.explode("spans.value").alias("value"),
                          F.coalesce(F.col("owner").cast("string"), F.lit("")).alias("owner"),
                          F.coalesce(F.col("repository").cast("string"), F.lit("")).alias("repository"))
    spread = (values.distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners"),
                                    F.sum("n").alias("repositories")))
    single = (every.select(_key(F.col("spans")).alias("key"), "spans").distinct()
              .select("key", F.inline("spans")).join(spread, "value"))
    # in the order of their starts, a span can only overlap the next one or what reaches furthest before it
    order = Window.partitionBy("key").orderBy("start", "kind")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("kind") < BASE
    single = single.withColumns({
        "live": F.col("owners") < WIDELY, "reach": F.max(F.when(base, F.col("end"))).over(earlier),
        "base_start": F.when(base, F.col("start"))}).withColumn(
        "next", F.expr("lead(base_start) IGNORE NULLS OVER (PARTITION BY key ORDER BY start, kind)"))
    alone = (F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end")))
    kept = single.where(base | (F.col("live") & alone)).withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return kept.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "end", "owners", "repositories", "live", "covered"))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced: ``[secret]`` where it is live, ``[example]`` elsewhere.
    Spans that overlap are replaced together."""
    def clean(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """The text from start to end; a search for a place never passes more than one part."""
            first, last = F.floor(start / PART).cast("int"), F.floor(end / PART).cast("int")
            at, to = (start % PART + 1).cast("int"), (end % PART).cast("int")
            part = lambda i: F.coalesce(F.get(parts, i), F.lit(""))
            return F.when(first == last, F.substring(part(first), at, (end - start).cast("int"))).otherwise(F.concat(
                F.substring(part(first), at, F.lit(PART)), F.array_join(F.slice(parts, first + 2, last - first - 1), ""),
                F.substring(part(last), F.lit(1), to)))

        def shown(s: Column) -> Column:
            word = F.when(s["live"], "[secret]").otherwise("[example]")
            return F.when(s["start"] >= s["covered"], F.concat(between(s["covered"], s["start"]), word)).otherwise("")

        last = F.element_at(spans, -1)
        rest = between(F.greatest(last["covered"], last["end"]), F.char_length(text).cast("long"))
        return F.concat(F.array_join(F.transform(spans, shown), ""), rest)

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(parts, clean)).otherwise(text)


def without_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with the secrets in column text replaced (see ``redact``) and all else unchanged.

    Null texts stay null. A column n_chars, if there is one, is set to the new length.
    """
    marked = stored(docs.withColumn("_found", candidates(F.col("text"))))
    few = marked.where(F.size("_found") > 0)
    judged = judge(few.select(F.col("_found").alias("spans"), F.col(repository).alias("repository"),
                              F.col(owner).alias("owner")))
    judged = judged.select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    few = (few.withColumn("_key", _key(F.col("_found"))).join(judged, "_key", "left")
           .withColumn("text", redact(F.col("text"), F.col("_spans"))))
    if "n_chars" in docs.columns:
        few = few.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where(F.size("_found") == 0).select(*docs.columns).union(few.select(*docs.columns))


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """(doc_id, spans) for every row of ``docs``, the spans judged as in ``judge``.

    Documents without secrets get an empty list; repeated rows come back as often as they stand
    in ``docs``.
    """
    found = stored(docs.select("doc_id", F.col(repository).alias("repository"),
                               F.col(owner).alias("owner"), candidates(F.col("text")).alias("spans")))
    judged = judge(found)
    empty = F.array().cast(judged.schema["spans"].dataType)
    return (found.select("doc_id", _key_or_none(F.col("spans")).alias("key"))
            .join(judged, "key", "left").select("doc_id", F.coalesce("spans", empty).alias("spans")))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, NAMES)), s["kind"] + 1)
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", name(s), s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, where they stand, and how many look live."""
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))
    of = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda k: of(lambda s: s["kind"] == k)
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{NAMES[k]}") for k in range(BASE)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < BASE)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        of(lambda s: s["live"]).alias("n_live"), of(lambda s: ~s["live"]).alias("n_examples"))
