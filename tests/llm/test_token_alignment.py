import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lakeshore.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = (os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))

# the same vocabulary for another library, applied to whole texts
WHOLE = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
WHOLE.encode_special_tokens = True


def plain_tokens(text, tokenizers):
    """Ids and byte ends of both sides for a whole text, or nothing if they don't spell it."""
    if not text:
        return [], []
    ours = WHOLE.encode(" " + text, add_special_tokens=False).ids
    theirs = tokenizers.piece_model.encode(text)
    sides = []
    for ids, spelled in zip((ours, theirs), tokenizers.spelled):
        parts = [spelled[i].as_py() for i in ids]
        if b"".join(parts) != (" " + text).encode():
            return [], []
        ends, total = [], 0
        for p in parts:
            total += len(p)
            ends.append((total, ids[len(ends)]))
        sides.append(ends)
    return sides


def plain_alignment(docs):
    tokenizers = token_alignment.tokenizer_pair(*FILES)
    linked, count = [], Counter()
    for doc, text in docs:
        a, b = plain_tokens(text, tokenizers)
        shared = sorted({e for e, _ in a} & {e for e, _ in b})
        groups = [([i for e, i in a if low < e <= high], [i for e, i in b if low < e <= high]) for low, high in zip([0, *shared], shared)]
        pairs = [(x, y) for ours, theirs in groups for x in ours for y in theirs]
        count.update(set(pairs))
        linked.append((doc, len(a), len(b), groups, pairs))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for doc, n_a, n_b, groups, pairs in linked:
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((doc, n_a, n_b, len(groups), len(pairs), sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs),
                    hashlib.sha256(spelled.encode()).hexdigest() if spelled else ""))
    return sorted(out, key=str)


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   ", "word word\tword\n\nword  x", "<|endoftext|> and <s> </s> <unk> <0x41>", "a▁b", "▁",
    "日本語のテキスト と 空白　全角 です", "Grüße aus Köln … “quoted” text ’s it's", "  nbsp  x  y  z\u0085 w  v", "naïve café ́ é ",
    "🙂🙃 👩‍👩‍👧 emoji 🇩🇪 flags", "x\x00y \x1c z \x7f w", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 5, "1234567890 " * 20, "word word\tword\n\nword  x",
    "\r\n  indented\r\n    code(); // done", "Привет мир как дела", "שלום עולם", "﻿bom ​ zero", "a" + " " * 100 + "b", "-" * 300,
]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 20, 0])
def test_odd_texts_match_whole_tokenization(spark, frequent):
    docs = list(enumerate(ODD)) + [(None, "a word"), (3, "   ")]
    table = spark.createDataFrame([(d, t, 5, "x") for d, t in docs], "doc_id long, text string, n_a int, pair string")
    got = token_alignment.align_tokens(table, *FILES, frequent=frequent)
    assert set(got.columns) == {*COLUMNS, "text", "pair"}
    assert sorted(map(tuple, got.select(COLUMNS).collect()), key=str) == plain_alignment(docs)


def test_documents_match_whole_tokenization(spark, small_tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    got = token_alignment.aligned_documents(spark, small_tables)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == plain_alignment(docs)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, *FILES).collect() == []
