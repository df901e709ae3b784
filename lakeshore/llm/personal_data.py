"""Finding and masking personal data with Spark SQL expressions only.

Regular expressions propose spans, checksums and range tests confirm them, and
words near a span, on either side, raise its score. E-mail, IP address, card and phone
spans stand on their own once confirmed. Two more kinds, ``iban`` (confirmed by
the mod-97 checksum) and ``national_id`` (three, two and four digits), are kept
only from ``min_score`` on, so a bare digit pattern needs a telling word nearby.

NULL and empty texts have no spans. Positions are code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import prepare
from lakeshore.tables import read_table

# The patterns are possessive, so a failed attempt never backtracks through a
# long run of characters, and a search only starts where a run starts.
LOCAL_PART = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]*[ ().0-9-][0-9]"
# Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_number(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}"


# Countries that aren't listed may have any length.
OTHER_IBAN = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join([*(account_number(*of) for of in IBAN_LENGTHS.items()), OTHER_IBAN]) + r")(?![A-Za-z0-9])"
)
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 40
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|karte|carte|tarjeta|credit",
    "phone": r"phone|\btel|call|mobile|fax",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": "social|ssn|security|national|identity",
}
BASE_KINDS = ("email", "ip", "card", "phone")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` (at most 20) pass the Luhn checksum."""
    padded = F.lpad(digits_of(value), 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = F.lit(0)
    for i in range(1, 21):
        total = total + F.substring(doubled if i % 2 else padded, i, 1).cast("int")
    return total % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod-97 checksum."""
    compact = F.regexp_replace(value, " ", "")
    digits = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    for i in range(26):
        digits = F.replace(digits, F.lit(chr(65 + i)), F.lit(str(10 + i)))
    remainder = F.aggregate(
        F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)),
        F.lit(0),
        lambda rest, digit: (rest * 10 + digit.cast("int")) % 97,
    )
    return remainder == 1


def is_confirmed(kind: str, value: Column) -> Column:
    """The check that a proposed span of ``kind`` has to pass."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(digits_of(value)).between(9, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


def spans_of_kind(text: Column, kind: str, pattern: str, possible: Column, base_score: float) -> Column:
    """Confirmed spans of one kind, in text order.

    ``possible`` is a cheap test that every text with a match passes. The text
    is cut at its matches; adding up the lengths of the parts gives positions.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )
    nothing = F.from_json(F.lit("[]"), "array<struct<start:int,value:string>>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        found = F.struct(start.alias("start"), part["value"].alias("value"))
        return F.struct(
            (start + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            F.when(part["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(found))).alias("found"),
        )

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), place, lambda done: done["found"])
    confirmed = F.filter(placed, lambda s: is_confirmed(kind, s["value"]))

    def context(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        after = F.substring(text, span["start"] + F.length(span["value"]) + 1, F.lit(CONTEXT_CHARS))
        return F.lower(F.concat(before, F.lit("\n"), after))

    scored = F.transform(
        confirmed,
        lambda s: F.struct(
            s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"), F.lit(kind).alias("kind"),
            (F.lit(base_score) + F.when(context(s).rlike(CONTEXT[kind]), 0.3).otherwise(0.0)).alias("score"),
        ),
    )
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,kind:string,score:double>>")
    return F.when(possible & text.rlike(pattern), scored).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", min_score: float = 0.5) -> DataFrame:
    """Add ``into``: an array of (start, end, kind, score), by start and then kind.

    Kinds rank in the order email, ip, card, phone, iban, national_id where two
    spans start together. Spans of different kinds may overlap.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digit = whole.rlike("[0-9]")
    kinds = [
        ("email", EMAIL, whole.contains("@"), 0.7),
        ("ip", IP, digit, 0.6),
        ("card", CARD, digit, 0.7),
        ("phone", PHONE, whole.contains("+"), 0.6),
        ("iban", IBAN, digit, 0.7),
        ("national_id", NATIONAL_ID, whole.contains("-"), 0.3),
    ]
    found = [spans_of_kind(whole, *kind) for kind in kinds]
    names = F.array(*[F.lit(kind[0]) for kind in kinds])
    kept = F.filter(F.concat(*found), lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= min_score))
    keyed = F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["score"].alias("score"),
    ))
    return docs.withColumn(into, F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["score"].alias("score"),
    )))


def mask_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the first one is replaced and the rest of the later
    ones is removed with it. NULL stays NULL.
    """
    whole = F.col(text)

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(whole, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["start"] >= done["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, label).alias("text")
        )

    masked = F.aggregate(
        F.col(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
        lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.length(whole))),
    )
    return docs.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(whole))


def of_kinds(*kinds: str) -> Column:
    """The entries of ``spans`` of the given kinds."""
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts by kind and a digest of the base kinds."""
    prepare(spark)
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = of_kinds(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
