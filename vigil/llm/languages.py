"""Language identification by how well labelled text explains an unknown one.

For each language a suffix automaton holds every substring of some labelled
text. An unknown text is cut into phrases, each the longest that the automaton
still contains. Text in the automaton's language falls into few long phrases,
other text into many short ones. The language that needs fewest wins, counted
in bits, since more labelled text gives longer phrases anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from vigil.llm.words import pieces, text_bytes
from vigil.operators.joins import size_checked_broadcast
from vigil.sources.stage import shared_dir

STRETCHES, STRETCH = 512, 256    # labelled stretches of text for each language, at most, and their characters
LANGUAGES = 200                  # languages learned, at most: those with most labelled texts
PIECE = 512                      # symbols parsed in a row; phrases start anew behind them
BATCH_BYTES = 4 << 20
UNKNOWN = "und"
_PLAIN = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' lower-case letters as UTF-8 bytes, a space for each run of anything else in ASCII, and their offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = _PLAIN[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[kept], np.append(0, np.cumsum(kept))[offsets]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """For each state, the next one by byte; from state 0 exactly the substrings of ``data`` can be followed."""
    follow: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in data:
        new, at = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = new
            at = link[at]
        if at >= 0:
            other = follow[at][byte]
            if length[other] > length[at] + 1:
                # the longer strings of this state occur in other places than the shorter ones: part them
                shorter = len(follow)
                follow.append(dict(follow[other]))
                length.append(length[at] + 1)
                link.append(link[other])
                link[other] = shorter
                while at >= 0 and follow[at].get(byte) == other:
                    follow[at][byte] = shorter
                    at = link[at]
                other = shorter
            link[new] = other
        last = new
    return follow


@dataclass
class Language:
    """A suffix automaton as three arrays: the transition from ``state`` by ``byte`` leads to ``target``."""

    name: str
    size: int    # bytes of labelled text
    state: np.ndarray
    byte: np.ndarray
    target: np.ndarray

    def table(self, classes: np.ndarray) -> np.ndarray:
        """The next state for each state and byte class, 0 where there is none."""
        width = int(classes.max()) + 1
        table = np.zeros((int(self.target.max()) + 1) * width, np.int32)
        table[self.state * width + classes[self.byte]] = self.target
        return table


def learn_languages(labelled: DataFrame, stretches: int = STRETCHES) -> list[Language]:
    """One automaton for each language in ``labelled`` (a text and its language).

    Each is built from at most ``stretches`` different texts, chosen by their
    hash, and a stretch of ``STRETCH`` characters from each, anywhere in the text.
    """
    shared_dir(labelled.sparkSession)
    labelled = labelled.toDF("text", "language").where("text is not null and language is not null")
    counts = labelled.groupBy("language").count().orderBy(F.desc("count"), "language").limit(LANGUAGES)
    hashed = labelled.join(size_checked_broadcast(counts.checkpoint()), "language").withColumn("hash", F.xxhash64("text"))
    # thin out first, since copies of a text all have its hash
    some = hashed.where(F.pmod("hash", "count") < 8 * stretches)
    start = 1 + F.pmod(F.xxhash64("hash"), F.greatest(F.lit(1), F.length("text") - STRETCH))
    cut = some.select("language", "hash", F.substring("text", start.cast("int"), F.lit(STRETCH)).alias("text"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    chosen = cut.groupBy("language", "hash").agg(F.min("text").alias("text")).withColumn("place", order).where(F.col("place") <= stretches)

    def build(table: pa.Table) -> pa.Table:
        data, _ = symbols(pc.binary_join_element_wise(table.sort_by("place")["text"].combine_chunks(), " ", ""))
        follow = suffix_automaton(data.tobytes())
        edges = np.array([(state, byte, target) for state, after in enumerate(follow) for byte, target in after.items()],
                         np.int32).reshape(-1, 3)
        return pa.table({"name": table["language"][:1], "size": [len(data)],
                         "edges": pa.array([edges.tobytes()], pa.binary())})

    rows = chosen.groupBy("language").applyInArrow(build, "name string, size long, edges binary").collect()
    return [Language(r.name, r["size"], *np.frombuffer(r.edges, np.int32).reshape(-1, 3).T)
            for r in sorted(rows) if r.edges]


def count_phrases(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Phrases that each text falls into. All texts advance together, in pieces of ``PIECE`` symbols."""
    width = int(classes.max()) + 1
    number = -(-np.diff(offsets) // PIECE)
    text = np.repeat(np.arange(len(number)), number)
    start = offsets[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    length = np.minimum(PIECE, offsets[text + 1] - start)
    order = np.argsort(-length, kind="stable")
    text, start = text[order], start[order]
    active = np.searchsorted(-length[order], -np.arange(PIECE), "left")  # pieces longer than each step
    codes, root = classes[data], table[:width]
    state, phrases = np.zeros(len(text), np.int32), np.zeros(len(text), np.int64)
    for step in range(PIECE):
        n = active[step]
        if not n:
            break
        code, before = codes[start[:n] + step], state[:n]
        after = table[before * width + code]
        ends = (after == 0) | (before == 0)
        phrases[:n] += ends
        state[:n] = np.where(ends, root[code], after)
    return np.bincount(text, phrases, len(number))


def identify_languages(docs: DataFrame, languages: Sequence[Language]) -> DataFrame:
    """All columns of ``docs`` (with a ``text``), ``language`` and ``score``.

    ``score`` is how many of the phrases that the second-best language needs the
    best one saves, from 0 to 1; with one language only it is 1. Ties go to the
    first name. A text that is NULL or has no letter is ``und`` with score 0, as is
    every text if ``languages`` is empty. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("language", "score").withColumns({
        "language": F.when(F.col("text").rlike(r"\p{L}"), F.lit("")), "score": F.lit(0.0)})
    known = np.zeros(256, bool)
    for one in languages:
        known[one.byte] = True
    classes = np.where(known, np.cumsum(known) - 1, known.sum()).astype(np.int32)
    names = np.array([one.name for one in languages] + [UNKNOWN], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=BATCH_BYTES):
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if languages:
                data, offsets = symbols(batch["text"])
                bits = np.array([count_phrases(data, offsets, one.table(classes), classes) * np.log2(one.size + 1)
                                 for one in languages])
                read = batch["language"].is_valid().to_numpy(zero_copy_only=False)
                best = np.where(read, bits.argmin(0), len(languages))
                if len(languages) > 1:
                    first, second = np.partition(bits, 1, axis=0)[:2]
                    score = np.where(read, 1 - first / np.maximum(second, 1e-9), 0.0)
                else:
                    score = read.astype(float)
            yield pa.record_batch([*batch.columns[:-2], pa.array(names[best], pa.string()), score], names=batch.schema.names)

    return docs.mapInArrow(identify, docs.schema)
