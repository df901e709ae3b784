import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshore.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packed(rows, texts, tokenizer_file, capacity=packing.CAPACITY):
    """Pieces match the tokenizer's own ids and fill their sequences without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"]) for r in own] == [(k, k * capacity) for k in range(-(-len(ids) // capacity))], doc
        for r in own:
            part = ids[r["start"] : r["start"] + capacity]
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes())), (doc, (text or "")[:80])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_pack_close_to_the_bound(spark, tables, tokenizer_file):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = packing.packed_documents(spark, tables).collect()
    used = check_packed(rows, texts, tokenizer_file)
    assert used <= -(-sum(r["length"] for r in rows) // packing.CAPACITY) + 1


def test_odd_texts_get_the_tokenizers_own_ids(spark, tokenizer_file):
    texts = [
        None, "", " \n\t", "It's they'LL don't 'S", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "İstanbul, İ, ΟΔΟΣ. Σ,",
        "élé, é ́ ạ́,", "x1y22 3.14 a_b--c... ***", "日本語、テスト 한국어!", "a b c\x1cd\x85e​f",
        "A" * 3000, "word " * 9000, "😀😀 ok👍🏽.", "ﬁ Ǆ, ß ẞ.", "\x00a \x07,", "a≠ b≮",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    check_packed(packing.pack_documents(docs, tokenizer_file).collect(), dict(enumerate(texts)), tokenizer_file)


def test_repeated_rows_and_no_rows(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "same text")] * 50 + [(None, "x")], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_file).collect()
    assert len(rows) == 51 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 51
    assert packing.pack_documents(docs.limit(0), tokenizer_file).collect() == []


@pytest.mark.parametrize("seed", range(12))
def test_plans_place_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    counts = np.concatenate([[0], rng.integers(0, 1 + 10 ** rng.integers(0, 4), capacity) * (rng.random(capacity) < 0.6)]).astype(int)
    plan = packing.Plan(counts)
    filled, seen = {}, [0] * (capacity + 1)
    for length, first, count, sequence, offset in sorted(plan.runs):
        assert first == seen[length]
        seen[length] += count
        for k in range(count):
            filled.setdefault(sequence + k, []).append((offset, length))
    assert seen == list(counts) and set(filled) == set(range(plan.sequences))
    for places in filled.values():
        assert sum(n for _, n in places) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:]))
    total = sum(n * c for n, c in enumerate(counts))
    assert plan.sequences <= 1.25 * total / capacity + 1
