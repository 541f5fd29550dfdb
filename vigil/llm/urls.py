"""URL rules as one bit-parallel automaton.

Every rule is a glob over ``host/path``. All globs lie side by side in a few
64-bit words, one bit for each character and one for each start. Reading one
character moves the states of all globs at once by a shift and two masks, for
a whole batch of URLs. The bits of better rules stand higher, so the highest
bit left at the end names the rule that decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import text_bytes

_ONE = np.uint64(1)


@dataclass(frozen=True)
class Rule:
    """``globs``: ``*`` is any text, ``?`` any one byte, ``+`` any text without a slash."""
    name: str | None
    verdict: str
    globs: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """For a host and its subdomains, where the path starts with ``path``."""
    return Rule(host + path, verdict, (f"{host}{path}*", f"+.{host}{path}*"))


class Automaton:
    """Rules in order of preference, best first."""

    def __init__(self, rules: Sequence[Rule]):
        moves: list[tuple[str, str]] = []  # (character that enters the state, characters that stay in it)
        self.finals: dict[int, int] = {}
        starts = []
        for number, rule in reversed(list(enumerate(rules))):
            for glob in rule.globs:
                starts.append(len(moves))
                moves.append(("", ""))
                for c in glob:
                    if c in "*+":
                        moves[-1] = (moves[-1][0], "*" if "*" in (c, moves[-1][1]) else c)
                    else:
                        moves.append((c, ""))
                self.finals[len(moves) - 1] = number
        n = len(moves) // 64 + 1
        self.enter, self.stay = np.zeros((256, n), np.uint64), np.zeros((256, n), np.uint64)
        self.start, self.final = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        for i, (char, loop) in enumerate(moves):
            word, bit = divmod(i, 64)
            mask = _ONE << np.uint64(bit)
            if char:
                self.enter[slice(None) if char == "?" else ord(char), word] |= mask
            if loop:
                self.stay[:, word] |= mask
            if loop == "+":
                self.stay[ord("/"), word] &= ~mask
            if i in starts:
                self.start[word] |= mask
            if i in self.finals:
                self.final[word] |= mask

    def best(self, urls: pa.Array) -> np.ndarray:
        """Number of the best rule that fits each URL, or -1."""
        data, offsets = text_bytes(urls)
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        begin, live = offsets[:-1][order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        state = np.tile(self.start, (len(size), 1))
        for i, n in enumerate(live):
            now, char = state[:n], data[begin[:n] + i]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[char]) | (now & self.stay[char])
        state &= self.final
        found = np.full(len(size), -1)
        for word in range(state.shape[1]):
            for half in (0, 32):
                part = (state[:, word] >> np.uint64(half)) & np.uint64(0xFFFFFFFF)
                hit = np.flatnonzero(part)
                bit = np.frexp(part[hit].astype(float))[1] - 1
                found[order[hit]] = [self.finals[int(b) + half + 64 * word] for b in bit]
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of ``scheme://host/path?query#fragment``; else both empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """All columns of ``pages`` and ``host``, ``path``, ``rule`` and ``verdict``.

    The first of ``rules`` that fits decides; where none does, ``rule`` is NULL
    and ``verdict`` is ``otherwise``. Columns of ``pages`` with these names are
    replaced.
    """
    automaton = Automaton(rules)
    names, verdicts = pa.array([r.name for r in rules], pa.string()), pa.array([r.verdict for r in rules], pa.string())
    host, path = host_and_path(F.col("url"))
    split = (pages.withColumn("__host", host).withColumn("__path", path).drop("host", "path", "rule", "verdict")
             .withColumnsRenamed({"__host": "host", "__path": "path"})
             .withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = pa.compute.binary_join_element_wise(batch["host"], batch["path"], "")
            best = automaton.best(urls)
            best = pa.array(best, mask=best < 0)
            yield pa.record_batch([*batch.columns[:-2], names.take(best),
                                   verdicts.take(best).fill_null(otherwise)], names=batch.schema.names)

    return split.mapInArrow(judge, split.schema)
