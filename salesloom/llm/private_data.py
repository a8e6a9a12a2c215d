"""Personal data in texts: patterns propose, checksums confirm, context adjusts the score.

Everything is a column expression, so a scan is one projection without a shuffle. Positions
come from the pieces of text between a pattern's matches: each match starts where the pieces
and matches before it end. Patterns take their runs possessively and start them only at a
run's edge, so a long run of digits or letters costs one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before a match in which a context word raises its score.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
#: Spans that score less stay in the text when it is redacted.
REDACT_SCORE = 0.5

#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())

_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """ISO 7064 remainder of an account number: its first four characters moved last, letters as 10 to 35."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c < "A", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


class Kind(NamedTuple):
    """A kind of personal data; a match counts only if it is confirmed.

    With `head`, the pattern takes that many characters and looks ahead at the whole match, its
    group 1, so that the next match may begin inside one that is not confirmed.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    context: str
    score: float
    base: bool = True
    head: int = 0


KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++", lambda m: F.lit(True), "mail|contact", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?(?:\.|$)){4}$"), r"\bip\b|host|server|address", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: let(_digits(m), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d)), "card|visa|credit|payment", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), "phone|call|tel|mobile|fax", 0.6),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_IBAN})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}", lambda m: _mod_97(m) == 1, "iban|account|bank", 0.8, False, 4),
]


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed matches of one kind: start, rank of the kind, end and score, in text order."""
    def locate(found: Column) -> Column:
        pieces = F.split(text, kind.pattern, -1)
        ends = lambda done, at: F.struct(at.alias("at"), done.alias("done"))
        def step(before: Column, pair: Column) -> Column:
            start = before["at"] + F.length(pair["piece"])
            end = start + F.length(pair["match"])
            return ends(F.concat(before["done"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))), start + kind.head if kind.head else end)
        pairs = F.slice(F.arrays_zip(pieces.alias("piece"), found.alias("match")), F.lit(1), F.size(found))
        none = F.array().cast("array<struct<start:int,end:int,match:string>>")
        return F.aggregate(pairs, ends(none, F.lit(0)), step, lambda all_: all_["done"])

    def scored(span: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS))))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.head > 0)))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    return let(matches, lambda found: F.when(F.size(found) == 0, none).otherwise(
        F.transform(F.filter(locate(found), lambda s: kind.confirmed(s["match"])), scored)))


def private_spans(text: Column) -> Column:
    """All personal data in a text, by start and kind: code points from 0, end exclusive.

    Null counts as empty. Matches of two kinds may overlap, and so may account numbers; others of one kind never do.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, rank, kind) for rank, kind in enumerate(KINDS))))


def redact(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind, such as [EMAIL]. Null stays null."""
    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        kept = F.substring(text, done["at"] + 1, start - done["at"])
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(span["end"].alias("at"), F.concat(
            done["parts"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    sure = F.filter(private_spans(text), lambda s: s["score"] >= REDACT_SCORE)
    return let(sure, lambda spans: F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))))


def redact_private_data(docs: DataFrame) -> DataFrame:
    """The documents, all rows and columns, with personal data in `text` replaced."""
    return docs.withColumn("text", redact(F.col("text")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Counts, positions and scores of the personal data in each document.

    docs has doc_id and text; other columns are ignored and repeated rows kept. base_sha256
    digests the spans of the base kinds; spans and scores list all of them in order.
    """
    found = docs.select(F.col("doc_id").cast("long"), private_spans(F.col("text")).alias("found"))
    names = [k.name for k in KINDS if k.base]
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = _joined(F.filter("found", lambda s: s["kind"].isin(names)))
    return found.select("doc_id", *map(count, names), F.sha2(base.cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
                        F.array_join(F.transform("found", lambda s: F.format_number(s["score"], 1)), ",").alias("scores"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the personal data in all documents."""
    return find_private_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
