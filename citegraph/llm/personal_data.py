"""Find and mask personal data with Spark SQL functions only.

A regular expression per kind proposes spans, a checksum or range test confirms
them, and words shortly before a span raise its score; a span counts from a
score of 0.5. The repeats in the patterns never give back what they took,
so a text of any length is read in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    return match.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}\z")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _is_account(match: Column) -> Column:
    """Mod-97 test: the first four characters move to the end, letters count from 10, the remainder is 1."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(moved, F.lit("."), F.lit(0)),
        F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    ) == 1


# Countries by the length of their account numbers.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA MG ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of exactly the length their country has, so that no following word is taken for a part."""
    def number(length: int) -> str:
        fours, rest = divmod(length - 4, 4)
        return f"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    numbers = "|".join(f"(?:{countries.replace(' ', '|')}){number(length)}" for length, countries in ACCOUNT_COUNTRIES.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# In the order in which spans with the same start are listed.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", _is_card, 0.7, "card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", _account_pattern(), _is_account, 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
         r"\bssn\b|social security"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
# Kinds that can hold a part of another kind are masked first.
MASK_ORDER = ["email", "iban", "phone", "card", "ip", "ssn"]


def _score(kind: Kind, match: Column, before: Column) -> Column:
    """0 for a match that the test rejects, else the kind's score plus what its context adds."""
    near = F.lower(F.right(before, F.lit(CONTEXT_CHARS))).rlike(kind.context)
    return F.when(kind.confirm(match), F.lit(kind.score) + F.when(near, CONTEXT_GAIN).otherwise(0.0)).otherwise(0.0)


def _span(kind: Kind, order: int) -> Callable[[Column], Column]:
    def span(piece: Column) -> Column:
        start = piece["_offsets"] + F.length(piece["_rest"])
        return F.struct(
            start.alias("start"), F.lit(order).alias("order"), (start + F.length(piece["_match"])).alias("end"),
            F.lit(kind.name).alias("kind"), _score(kind, piece["_match"], piece["_rest"]).alias("score"),
        )

    return span


def _hidden(kind: Kind) -> Callable[[Column, Column], Column]:
    def hidden(rest: Column, match: Column) -> Column:
        shown = F.when(_score(kind, match, rest) >= LEAST_SCORE, f"[{kind.name.upper()}]").otherwise(match)
        return F.when(match.isNull(), rest).otherwise(F.concat(rest, shown))

    return hidden


def _cut(df: DataFrame, kind: Kind, text: str) -> DataFrame:
    """Add ``_match``, the matches in ``text``, and ``_rest``, the text before, between and after them."""
    df = df.withColumn("_match", F.regexp_extract_all(F.col(text), F.lit(kind.pattern), F.lit(0)))
    return df.withColumn("_rest", F.when(F.size("_match") > 0, F.split(F.col(text), kind.pattern, -1)))


def _sums_before(lengths: str, block: int = 512) -> Column:
    """For each item of an array, the sum of all items before it.

    Appending to an array copies it, so sums run within blocks of fixed size
    and the blocks' own sums are added afterwards.
    """
    run = "(s, x) -> named_struct('sum', s.sum + x, 'list', concat(s.list, array(s.sum)))"
    empty = "cast(array() as array<bigint>)"
    piece = f"slice({lengths}, b * {block} + 1, {block})"
    blocks = f"sequence(0, cast((size({lengths}) - 1) div {block} as int))"
    totals = f"transform({blocks}, b -> aggregate({piece}, 0L, (s, x) -> s + x))"
    return F.expr(
        f"flatten(zip_with({blocks}, aggregate({totals}, named_struct('sum', 0L, 'list', {empty}), {run}, s -> s.list), "
        f"(b, offset) -> aggregate({piece}, named_struct('sum', offset, 'list', {empty}), {run}, s -> s.list)))"
    )


def find_spans(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add an array of all personal data in ``text``, ordered by start.

    Each item has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and ``score``. Every row is treated by itself: repeated rows get equal
    results, null and empty texts an empty array. Other columns stay, unless
    they are called ``into`` or start with an underscore and a name used here.
    """
    kept = [c for c in df.columns if c != into]
    found = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    for order, kind in enumerate(KINDS):
        found = _cut(found, kind, "_text")
        found = found.withColumn("_lengths", F.zip_with(
            "_match", F.slice("_rest", 1, F.size("_match")), lambda m, r: (F.length(m) + F.length(r)).cast("long")))
        found = found.withColumn("_offsets", F.when(F.size("_match") > 0, _sums_before("_lengths")))

        pieces = F.arrays_zip("_match", F.slice("_rest", 1, F.size("_match")).alias("_rest"), "_offsets")
        items = F.transform(pieces, _span(kind, order))
        found = found.withColumn(f"_{kind.name}", F.when(
            F.size("_match") > 0, F.filter(items, lambda s: s["score"] >= LEAST_SCORE)))
        found = found.drop("_match", "_rest", "_lengths", "_offsets")
    none = F.expr("cast(array() as array<struct<start:bigint,order:int,end:bigint,kind:string,score:double>>)")
    spans = F.array_sort(F.concat(*[F.coalesce(F.col(f"_{kind.name}"), none) for kind in KINDS]))
    spans = F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"]))
    return found.select(*kept, spans.alias(into))


def mask(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Null texts stay null. All other columns and rows stay as they are.
    """
    masked = df
    for name in MASK_ORDER:
        kind = next(k for k in KINDS if k.name == name)
        masked = _cut(masked, kind, text)
        masked = masked.withColumn(text, F.when(
            F.size("_match") > 0, F.array_join(F.zip_with("_rest", "_match", _hidden(kind)), "")).otherwise(F.col(text)))
        masked = masked.drop("_match", "_rest")
    return masked


def span_report(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of the base spans, and all spans as text."""
    found = find_spans(documents.select("doc_id", "text"), into="found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *[count(name) for name in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
