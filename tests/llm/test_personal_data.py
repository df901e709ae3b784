"""The texts and numbers here are made up for the tests."""

import hashlib
import re

import pytest

from lakeshore.llm import personal_data as pd_ops

WORDS = "[\\x20\\x09]"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    """The base kinds by a direct search, one kind after the other."""
    out = []
    for rank, (kind, pattern) in enumerate((("email", EMAIL), ("ip", IP), ("card", CARD), ("phone", PHONE))):
        for m in re.finditer(pattern, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            keep = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if keep:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


TEXTS = [
    None, "", " ", "no data here",
    "mail a.b@x.org, b@c_d@e.f.g and @x.y", "é日 a@b.c_d@e.f 10.0.0.1.2.3.4.5", "256.1.1.1.1 001.02.3.4 1.2.3",
    "card 4111 1111 1111 1111 4 and 4111-1111-1111-1111 x 4111  1111", "4111111111111111" * 2, "0" * 15, "5 5 5 5 5 5 5 5 5 5 5 5 5 5 5",
    "call +1 (243) 555-5526. or +49 30 1234567-", "+1 +12345678901234567", "+1234567890@x.y 😀 1.1.1.1", "a" * 5000 + "@b.c",
    "1 " * 20000, "x.y@z.w " * 300, "1.1.1.1 " * 200 + "+1234567890", "a@b..c a@-.- .@..a a%b@c.d.",
]


def test_base_spans_match_a_direct_search(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = pd_ops.find_personal_data(rows).withColumn("all", pd_ops.joined("spans")).collect()
    for row in found:
        got = ",".join(s for s in row["all"].split(",") if s.split(":")[0] in pd_ops.BASE_KINDS)
        assert got == plain_spans(row["text"]), (row["text"] or "")[:60]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_documents_match_a_direct_search(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = pd_ops.personal_data_report(spark, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["base_sha256"] == hashlib.sha256(plain_spans(texts[row["doc_id"]]).encode()).hexdigest()


def test_checksums_and_context_decide_added_kinds(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "DE88370400440532013000", "ssn 078-05-1120", "part 078-05-1120"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [[s["kind"] for s in r["spans"]] for r in pd_ops.find_personal_data(rows).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["national_id"], []]


def test_account_numbers_end_at_their_length(spark):
    texts = [
        "BE68 5390 0754 7034 BIC GEBABEBB", "BE68 5390 0754 7034 12 EUR", "BE68539007547034 DE89 3704 0044 0532 0130 00 A1",
        "NO93 8601 1117 947 OK", "BE68 5390 0754 7035 BIC",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pd_ops.find_personal_data(rows).orderBy("doc_id").collect()
    got = [[r["text"][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "iban"] for r in found]
    assert got == [["BE68 5390 0754 7034"], ["BE68 5390 0754 7034"], ["BE68539007547034", "DE89 3704 0044 0532 0130 00"], ["NO93 8601 1117 947"], []]


def test_context_is_read_on_both_sides_and_past_other_spans(spark):
    texts = ["078-05-1120 (SSN)", "SSN: 078-05-1120, 219-09-9999", "078-05-1120" + " " * 60 + "SSN", "é日😀 078-05-1120 is my ssn"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pd_ops.find_personal_data(rows).orderBy("doc_id").collect()
    assert [[s["start"] for s in r["spans"]] for r in found] == [[0], [5, 18], [], [4]]
    masked = pd_ops.mask_personal_data(pd_ops.find_personal_data(rows)).orderBy("doc_id").collect()
    assert masked[1]["text"] == "SSN: [NATIONAL_ID], [NATIONAL_ID]"


def test_masking_replaces_spans_and_keeps_the_rest(spark):
    rows = spark.createDataFrame(
        [(1, "é a@b.cd, 10.0.0.1!", 5), (2, None, 5), (3, "clean", 5), (4, "+111.111.111.111 x", 5)],
        "doc_id long, text string, spans int",
    ).withColumnRenamed("spans", "other")
    masked = pd_ops.mask_personal_data(pd_ops.find_personal_data(rows)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked][:3] == ["é [EMAIL], [IP]!", None, "clean"]
    assert masked[3]["text"] == "[PHONE] x"


def test_no_rows(spark):
    assert pd_ops.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
