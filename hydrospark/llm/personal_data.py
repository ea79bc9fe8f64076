"""Personal data in documents, by patterns and by the words around them.

Strict patterns find e-mail and network addresses, payment cards and phone
numbers, and passwords and keys next to their names. These seeds show in which wordings such data stands. A graph of
wordings and values is then scored in turns: a wording is as good as the
values it introduces, a value as good as its best wording.

Good wordings then find what no pattern knows: numbers that the strict patterns
turned down, account names, codes of letters and digits, and addresses written
out in words. Plain words after the same wording stay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.llm.common import let, row_key, shuffled, stage

#: Characters before a match that may hold its wording.
BEFORE = 48
ROUNDS = 3
#: Distinct values that a wording must introduce, and the score it must reach.
MIN_VALUES, MIN_SCORE = 5, 0.8
#: Digits of the shortest number that a wording can turn into personal data.
MIN_DIGITS = 6
#: Share of its texts in which a wording must introduce what strict patterns know.
MIN_SEEDED = 0.1
#: Words after a wording that are searched; an address written out in words has fewer.
AFTER = 12
#: White space and opening marks before what a wording introduces.
OPENING = r"^\s*+[\"'(<\[]*+"
#: "name at example dot org".
SPELLED = (r"(?i)" + OPENING + r"(\w[\w.+-]*+\s++(?:at|\(at\)|\[at\])\s++\w[\w-]*+"
           r"(?:\s++(?:dot|\(dot\)|\[dot\])\s++\w[\w-]*+)++)")
#: An account name with @ or an underscore, or letters mixed with four digits or more.
CODE = OPENING + r"((?:@(?=\w{3})|(?=[\w-]*_)|(?=[\w-]*[A-Za-z])(?=(?:[A-Za-z_-]*+[0-9]){4}))\w++(?:-\w++)*+)"
#: The start of an address or number of the kinds that strict patterns know.
KNOWN = OPENING + r"(?:[\w.%+-]++@\w|\+?[0-9](?:[\x20().-]*+[0-9]){5})"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """A pattern, a character each match has, and what a match must satisfy.

    Repeats are possessive and start only where a run of their characters
    does, so long runs neither overflow the stack nor are scanned again from
    each of their characters.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]


#: Between the name of a secret and its value.
_IS = r"[\"']?\s{0,4}[=:]\s{0,4}[\"']?"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda x: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", lambda x: x.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda x: F.length(_digits(x)).between(12, 19) & F.call_function("luhn_check", _digits(x))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda x: F.length(_digits(x)).between(9, 15)),
    Kind("secret", rf"(?i)\b(?:password|passwd|secret|token|(?:api|access|private)[_-]?key){_IS}[A-Za-z0-9+/_.~-]{{8,}}+", "",
         lambda x: x.rlike("[A-Za-z]") & (F.length(_digits(x)) >= 2)),
)


#: Names of kinds by their number; the last is for what only wordings find.
NAMES = (*(kind.name for kind in KINDS), "id")
SECRET = NAMES.index("secret")


def _matches(text: Column, order: int) -> Column:
    """All matches of a kind with the length and end of the text before each."""
    kind = KINDS[order]
    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), lambda hits: F.when(F.size(hits) > 0, let(
        F.split(text, kind.pattern), lambda gaps: F.transform(hits, lambda hit, i: F.struct(
            F.lit(order).alias("kind"), i.alias("nth"), F.length(F.get(gaps, i)).alias("gap"),
            F.right(F.get(gaps, i), F.lit(BEFORE)).alias("before"), hit.alias("value"))))))
    return F.when(F.contains(text, F.lit(kind.needs)), found)


def _mentions(docs: DataFrame) -> DataFrame:
    """One row per match, with its place, its wording and whether it is valid."""
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,before:string,value:string>>")
    rows = docs.select("key", F.inline(F.concat(
        *(F.coalesce(_matches(F.col("text"), order), none) for order in range(len(KINDS))))))
    # Rows of equal key give the same matches, and each must count once in the sum below.
    rows = rows.repartition("key", "kind").dropDuplicates(["key", "kind", "nth"])
    so_far = Window.partitionBy("key", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col("kind") == SECRET, F.regexp_replace("value", f"^[^=:\"'\\s]+{_IS}", "")).otherwise(F.col("value"))
    valid = F.lit(False)
    for order, kind in enumerate(KINDS):
        valid = F.when(F.col("kind") == order, kind.valid(F.col("value"))).otherwise(valid)
    return (rows.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("long"))
            .withColumn("value", value)
            .withColumn("start", F.col("end") - F.length("value"))
            .select("key", "kind", "start", "end", "value", valid.alias("valid"),
                    F.regexp_replace(F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s*\z", 1)), r"\s+", " ").alias("wording")))


def _good_wordings(mentions: DataFrame) -> DataFrame:
    """Wordings that introduce personal data of a kind: (wording, kind, score)."""
    values = mentions.where("wording != ''").groupBy("wording", "value").agg(
        *(F.max((F.col("valid") & (F.col("kind") == order)).cast("double")).alias(kind.name)
          for order, kind in enumerate(KINDS)))
    often = values.groupBy("wording").count().where(F.col("count") >= MIN_VALUES).select("wording")
    edges = stage(values.join(often, "wording"), "wordings")
    names = [kind.name for kind in KINDS]
    scored = edges
    for _ in range(ROUNDS):
        wordings = scored.groupBy("wording").agg(*(F.avg(n).alias(f"by_{n}") for n in names))
        best = edges.join(wordings, "wording").groupBy("value").agg(
            *(F.max(F.greatest(n, f"by_{n}")).alias(n) for n in names))
        scored = edges.select("wording", "value").join(best, "value")
    good = F.explode(F.array(*(F.struct(F.lit(order).alias("as_kind"), F.col(f"by_{n}").alias("wording_score"))
                               for order, n in enumerate(names)))).alias("good")
    return (wordings.select("wording", good).select("wording", "good.*").where(F.col("wording_score") >= MIN_SCORE)
            .groupBy("wording").agg(F.max_by("as_kind", "wording_score").alias("as_kind")))


def _introduced(docs: DataFrame, wordings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Account names, codes and written-out addresses that stand after good wordings.

    Texts with a good wording are found by the hashes of all their word pairs.
    Only wordings that introduce seeds in a tenth of their texts are looked at.
    A wording must mostly introduce personal data wherever it stands; one that
    common prose follows as well is left out. Copies of a place count once.
    """
    words = F.split(F.lower("text"), r"\s+")
    pairs = let(words, lambda w: F.when(F.size(w) > 2, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i - 1), F.get(w, i))))))
    parts = F.split("wording", " ")
    hashed = wordings.select("wording", F.xxhash64(F.get(parts, F.lit(0)), F.get(parts, F.lit(1))).alias("pair"))
    holding = stage(docs.select("key", F.explode(pairs).alias("pair")).join(hashed, "pair").select("key", "wording").distinct(), "holding")
    seeded = mentions.where("valid").select("key", "wording").distinct().groupBy("wording").agg(F.count("*").alias("seeded"))
    wordings = stage(holding.groupBy("wording").agg(F.count("*").alias("texts")).join(seeded, "wording")
                     .where(F.col("seeded") >= MIN_SEEDED * F.col("texts")).select("wording"), "telling-wordings")
    # From its files Spark knows how large this is, and moves the texts only if it can't send these keys to them.
    holding = stage(holding.join(wordings, "wording", "left_semi").select("key").distinct(), "telling-texts")
    pieces = F.regexp_extract_all("text", F.lit(r"\s*+\S++"), F.lit(0))
    rows = (docs.join(holding, "key", "left_semi").dropDuplicates(["key"])
            .select("key", F.posexplode(pieces).alias("nth", "piece")))
    order = Window.partitionBy("key").orderBy("nth")
    word = F.lower(F.regexp_replace("piece", r"^\s+", ""))
    places = (rows.withColumn("word", word).select(
        "key", F.concat_ws(" ", F.lag("word", 2).over(order), F.lag("word").over(order)).alias("wording"),
        F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("at"),
        F.array_join(F.collect_list("piece").over(order.rowsBetween(0, AFTER - 1)), "").alias("after"))
        .join(wordings, "wording")
        .withColumn("spelled", F.regexp_extract("after", SPELLED, 1)).withColumn("code", F.regexp_extract("after", CODE, 1)))
    places = stage(places.withColumn("known", F.col("after").rlike(KNOWN)), "introduced")
    personal = F.col("known") | (F.col("spelled") != "") | (F.col("code") != "")
    sure = (places.groupBy("wording", F.xxhash64("after")).agg(F.max(personal.cast("int")).alias("personal"))
            .groupBy("wording").agg(F.avg("personal").alias("share")).where(F.col("share") >= MIN_SCORE).select("wording"))
    value = F.when(F.col("spelled") != "", F.col("spelled")).otherwise(F.col("code"))
    start = (F.col("at") + F.length(F.regexp_extract("after", OPENING, 0))).cast("long")
    return (places.where(~F.col("known")).withColumn("value", value).where("value != ''").join(sure, "wording")
            .select("key", F.when(F.col("spelled") != "", NAMES.index("email")).otherwise(NAMES.index("id")).alias("kind"),
                    start.alias("start"), (start + F.length("value")).alias("end")))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data: ``key``, ``kind``, ``start``, ``end``, ``seed``.

    ``docs`` has ``text`` and a ``key``; rows of equal key must have equal
    texts. Places count code points, ends are exclusive. ``seed`` tells spans
    of strict patterns from those that wordings added; the latter never
    overlap the former.
    """
    mentions = stage(_mentions(docs), "mentions")
    seeds = mentions.where("valid").select("key", "kind", "start", "end", F.lit(True).alias("seed"))
    wordings = stage(_good_wordings(mentions), "good-wordings")
    likely = (mentions.where(~F.col("valid") & (F.length(_digits(F.col("value"))) >= MIN_DIGITS))
              .join(wordings, "wording").select("key", F.col("as_kind").alias("kind"), "start", "end"))
    likely = likely.unionByName(_introduced(docs, wordings, mentions))
    taken = seeds.select("key", F.col("start").alias("first"), F.col("end").alias("last"))
    added = (likely.dropDuplicates(["key", "start"])
             .join(taken, (likely["key"] == taken["key"]) & (likely["start"] < taken["last"]) & (taken["first"] < likely["end"]), "left_anti"))
    return seeds.union(added.withColumn("seed", F.lit(False)))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def _with_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans``, sorted by place and kind, to rows that have a ``key``."""
    spans = personal_spans(docs.select("key", "text")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "seed"))).alias("spans"))
    return docs.join(shuffled(spans), "key", "left").withColumn("spans", F.coalesce(
        "spans", F.array().cast(spans.schema["spans"].dataType)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, a count for each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_secret``), ``seeds`` of
    the strict patterns but for secrets, and ``spans`` with those that wordings added, of kind ``id``
    where no other fits. Both list ``kind:start:end``. A null or empty text has none.
    """
    rows = _with_spans(docs.select("doc_id", "text", row_key().alias("key"))).withColumn(
        "strict", F.filter("spans", lambda s: s.seed))
    return rows.select(
        "doc_id", *(_count(F.col("strict"), order).alias(f"n_{kind.name}") for order, kind in enumerate(KINDS)),
        _listed(F.filter("strict", lambda s: s.kind != SECRET)).alias("seeds"), _listed(F.col("spans")).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind.

    A card number becomes ``<card>``. Where spans overlap, the first one
    stands for all. All other columns and rows stay as they are.
    """
    names = F.array(*map(F.lit, NAMES))
    columns = docs.columns
    keyed = docs.select(F.struct(*columns).alias("row"), "text", row_key().alias("key"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.substr(F.col("text"), done.at + 1, span.start - done.at)
        return F.when(span.start >= done.at, F.struct(
            span.end.alias("at"), F.concat(done.text, kept, F.lit("<"), F.get(names, span.kind), F.lit(">")).alias("text"))
        ).otherwise(F.struct(F.greatest(done.at, span.end).alias("at"), done.text.alias("text")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate(
        "spans", start, cut, lambda done: F.concat(done.text, F.substr(F.col("text"), done.at + 1))))
    return _with_spans(keyed).select("row", text.alias("redacted")).select(
        *(F.col("redacted").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns))
