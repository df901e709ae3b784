"""Finding licence notices in documents with a suffix automaton.

One automaton accepts every run of words of all notices. It reads a document word
by word and always holds the longest run of notice words that ends there. Long
runs that follow each other both in the document and in one notice are chained,
so a notice is also found with words changed, added or left out; a chain counts
if it covers ``LEAST_SHARE`` of the notice. Phrases are shorter and count
wherever their words stand together.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case. NULL and empty texts have no words and no spans. Every row is scanned
by itself, so repeated rows give repeated results.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import ALPHANUMERIC, add_columns, words_of
from lakeshore.llm.decontamination import ranges
from lakeshore.llm.license_notices import NOTICES, PHRASES
from lakeshore.session import prepare
from lakeshore.tables import read_table

# Shorter runs of notice words are too common to say anything.
LEAST_WORDS = 4
# Words that may lie between two chained runs, in the document.
GAP = 10
LEAST_SHARE = 0.75
# Long runs are cut into overlapping lanes that advance side by side.
LANE = 1024

SPAN = "struct<label: string, first_word: int, end_word: int, share: double, phrase: boolean>"


def suffix_automaton(tokens: list[int]) -> tuple[list[dict], list[int], list[int], list[list[int]]]:
    """For each state: next states, suffix link, longest length, and where its strings end in ``tokens``."""
    following: list[dict] = [{}]
    link, length, ends, last = [-1], [0], [[]], 0
    for place, token in enumerate(tokens):
        new, state = len(following), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        ends.append([place])
        while state >= 0 and token not in following[state]:
            following[state][token] = new
            state = link[state]
        if state >= 0:
            old = following[state][token]
            if length[old] > length[state] + 1:
                copy = len(following)
                following.append(dict(following[old]))
                length.append(length[state] + 1)
                link.append(link[old])
                ends.append([])
                while state >= 0 and following[state].get(token) == old:
                    following[state][token] = copy
                    state = link[state]
                link[old] = old = copy
            link[new] = old
        last = new
    for state in sorted(range(1, len(link)), key=length.__getitem__, reverse=True):
        ends[link[state]].extend(ends[state])
    return following, link, length, ends


class NoticeScanner:
    """The automaton of all notices and phrases as tables, so that many documents can advance together."""

    def __init__(self, notices: tuple, phrases: tuple):
        self.notices, self.phrases = notices, phrases
        words, starts = words_of(pa.array([text for _, text in notices + phrases], pa.string()), ALPHANUMERIC)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        numbers = np.asarray(encoded.indices, dtype=np.int64) + 1
        self.sizes = np.diff(starts)
        # a number of its own after each notice keeps runs from crossing into the next one
        tokens = np.insert(numbers, starts[1:], -1 - np.arange(len(self.sizes)))
        following, link, length, ends = suffix_automaton(tokens.tolist())
        self.next = np.zeros((len(link), len(self.vocabulary) + 1), np.int32)
        self.kept = np.full(self.next.shape, -1, np.int32)  # how much of the current run survives the next word
        self.ending = np.zeros((len(link), len(phrases)), bool)  # phrases that the state's strings end with
        homes = [self._state_of(following, numbers[a:b]) for a, b in zip(starts[len(notices) : -1], starts[len(notices) + 1 :])]
        for state in sorted(range(len(link)), key=length.__getitem__):
            if state:
                self.next[state], self.kept[state] = self.next[link[state]], self.kept[link[state]]
                self.ending[state] = self.ending[link[state]] | (np.array(homes, np.int64) == state)
            for token, to in following[state].items():
                if token > 0:
                    self.next[state, token], self.kept[state, token] = to, length[state]
        first = starts[:-1] + np.arange(len(self.sizes))
        self.depth = int(self.sizes.max(initial=0))
        self.place_starts = np.concatenate([[0], np.cumsum([len(e) for e in ends])])
        places = np.array([p for e in ends for p in e], np.int64)
        self.place_notice = np.searchsorted(first, places, "right") - 1
        self.place_end = places - first[self.place_notice] + 1

    @staticmethod
    def _state_of(following: list[dict], tokens: np.ndarray) -> int:
        state = 0
        for token in tokens.tolist():
            state = following[state][token]
        return state

    def runs(self, numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State and length of the longest run of notice words that ends at each word."""
        states, lengths = np.zeros(len(numbers), np.int32), np.zeros(len(numbers), np.int32)
        known = np.concatenate([[0], (numbers > 0).astype(np.int8), [0]])
        edges = np.diff(known)
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        inner = starts[1:-1][(starts[1:-1] < len(numbers))]
        inner = np.unique(inner[(known[inner] > 0) & (known[inner + 1] > 0)])  # a document ends inside a run
        low, high = np.sort(np.concatenate([low, inner])), np.sort(np.concatenate([high, inner]))
        lanes = -(-(high - low) // LANE)
        run = np.repeat(np.arange(len(low)), lanes)
        own = low[run] + LANE * ranges(np.zeros(len(low), np.int64), lanes)
        at, end = np.maximum(own - self.depth, low[run]), np.minimum(own + LANE, high[run])
        order = np.argsort(at - end, kind="stable")
        at, end, own = at[order], end[order], own[order]
        active = np.searchsorted(at - end, -np.arange((end - at).max(initial=0)), "left")
        state, length = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
        for step, count in enumerate(active):
            place = at[:count] + step
            word = numbers[place]
            length[:count] = np.minimum(length[:count], self.kept[state[:count], word]) + 1
            state[:count] = self.next[state[:count], word]
            mine = place >= own[:count]
            states[place[mine]], lengths[place[mine]] = state[:count][mine], length[:count][mine]
        return states, lengths

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Number of words and spans of each text, by first word."""
        words, starts = words_of(texts, ALPHANUMERIC)
        numbers = np.asarray(pc.fill_null(pc.index_in(words, self.vocabulary), -1), dtype=np.int64) + 1
        states, lengths = self.runs(numbers, starts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]

        def add(text: int, label: str, first: int, end: int, share: float, phrase: bool) -> None:
            begin = int(starts[text])
            found[text].append({"label": label, "first_word": first - begin, "end_word": end - begin, "share": share, "phrase": phrase})

        for k, (label, _) in enumerate(self.phrases):
            size = int(self.sizes[len(self.notices) + k])
            ends = np.flatnonzero(self.ending[states, k] & (lengths >= size)) + 1
            for text, end in zip((np.searchsorted(starts, ends - 1, "right") - 1).tolist(), ends.tolist()):
                add(text, label, end - size, end, 1.0, True)

        longer = np.append(lengths[1:] == lengths[:-1] + 1, False) if len(lengths) else np.zeros(0, bool)
        longer[starts[1:-1][starts[1:-1] > 0] - 1] = False
        last = np.flatnonzero((lengths >= LEAST_WORDS) & ~longer)
        low, high = self.place_starts[states[last]], self.place_starts[states[last] + 1]
        last, place = np.repeat(last, high - low), ranges(low, high)
        text, notice = np.searchsorted(starts, last, "right") - 1, self.place_notice[place]
        rows = np.stack([text, notice, last + 1 - lengths[last], last + 1, self.place_end[place] - lengths[last], self.place_end[place]])
        rows = rows[:, notice < len(self.notices)]
        rows = rows[:, np.lexsort((rows[5], rows[3], rows[1], rows[0]))]
        cuts = np.flatnonzero(np.diff(rows[0], prepend=-1) | np.diff(rows[1], prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], rows.shape[1]]):
            text, notice = int(rows[0, a]), int(rows[1, a])
            for first, end, covered in chains(rows[2:, a:b].T.tolist()):
                share = covered / int(self.sizes[notice])
                if share >= LEAST_SHARE:
                    add(text, self.notices[notice][0], first, end, share, False)
        for own in found:
            own.sort(key=lambda s: (s["first_word"], s["end_word"], s["label"]))
        return np.diff(starts), found


def chains(runs: list[list[int]], gap: int = GAP) -> list[tuple[int, int, int]]:
    """First word, end and covered words of the best chains; each run is in one chain.

    ``runs`` are (start, end, start in the notice, end in the notice) by end. A run
    follows another that lies before it on both sides, at most ``gap`` words away;
    words in both count once.
    """
    covered, before = [], []
    for k, (start, end, own_start, own_end) in enumerate(runs):
        best, earlier = end - start, -1
        for j in range(k - 1, -1, -1):
            if runs[j][1] < start - gap:
                break
            shared = max(0, runs[j][1] - start, runs[j][3] - own_start)
            if shared < end - start and runs[j][3] < own_end and runs[j][1] < end and covered[j] + end - start - shared > best:
                best, earlier = covered[j] + end - start - shared, j
        covered.append(best)
        before.append(earlier)
    out, used = [], set()
    for k in sorted(range(len(runs)), key=lambda k: (-covered[k], k)):
        if k in used:
            continue
        at, first = k, runs[k][0]
        while at >= 0 and at not in used:
            used.add(at)
            first, at = runs[at][0], before[at]
        out.append((first, runs[k][1], covered[k] - (covered[at] if at >= 0 else 0)))
    return out


@lru_cache(maxsize=4)
def scanner(notices: tuple, phrases: tuple) -> NoticeScanner:
    """One set of tables for each Python worker."""
    return NoticeScanner(notices, phrases)


def scan_licenses(docs: DataFrame, text: str = "text", notices: tuple = NOTICES, phrases: tuple = PHRASES) -> DataFrame:
    """Add ``n_words`` and ``license_spans``, the places of licence notices and phrases.

    ``notices`` and ``phrases`` are (label, text) pairs, a few thousand words in all.
    A span has its label, first word, end, share of the notice that it covers, and
    whether it is a phrase. Columns of ``docs`` with these names are replaced.
    """

    def scan(part: pa.RecordBatch) -> list:
        counts, found = scanner(notices, phrases).spans(part[text])
        kinds = [("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("share", pa.float64()), ("phrase", pa.bool_())]
        return [pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.struct(kinds)))]

    return add_columns(docs, text, f"n_words long, license_spans array<{SPAN}>", scan)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: words, places of licence phrases, and the licences it names.

    ``first_word`` and ``last_word`` are the first and last starts of phrases;
    ``score`` is the largest share of a notice or phrase that was found.
    """
    prepare(spark)
    scanned = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("license_spans")
    phrases = F.filter(spans, lambda s: s["phrase"])
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).cast("long").alias("first_word"),
        F.array_max(phrases["first_word"]).cast("long").alias("last_word"),
        names(phrases).alias("base_labels"), names(spans).alias("labels"),
        F.coalesce(F.array_max(spans["share"]), F.lit(0.0)).alias("score"),
    )
