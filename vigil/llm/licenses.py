"""License names and short license notices in texts, also misspelt ones.

Names are found word by word. Notices are found with a bounded number of
errors: a notice with at most ``k`` errors, cut into ``k + 1`` parts, has at
least one part without any. The parts are searched as they are, and only the
text around a hit is matched with errors allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vigil.llm.words import NOT_ALPHANUMERIC, Words, byte_classes, find_words, lower_table, pieces

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the apache license, version 2.0": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software: you can redistribute it and/or modify": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use, copy, modify, and/or distribute this software": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
ERRORS_PER_CHARACTER = 0.1
SPAN = "array<struct<label:string,start:long,end:long,errors:int>>"
_WORD = byte_classes(NOT_ALPHANUMERIC)
_LOWER = lower_table()


def phrase_places(words: Words, phrase: str) -> np.ndarray:
    """First word of each place where the phrase's words follow one another within a text."""
    wanted = find_words(pa.array([phrase]), _WORD, _LOWER).hashes
    n = len(words.hashes) - len(wanted) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hit = np.flatnonzero(words.hashes[:n] == wanted[0])
    for k, h in enumerate(wanted[1:], 1):
        hit = hit[words.hashes[hit + k] == h]
    text = np.searchsorted(words.bounds, hit, "right")
    return hit[hit + len(wanted) <= words.bounds[text]]


class NoticeSearch:
    def __init__(self, notices: Mapping[str, str] = NOTICES, rate: float = ERRORS_PER_CHARACTER):
        self.notices = []
        for notice, label in notices.items():
            k = int(len(notice) * rate)
            cuts = [round(i * len(notice) / (k + 1)) for i in range(k + 2)]
            seeds = [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]
            pattern = regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={k}}}")
            self.notices.append((label, len(notice), k, seeds, pattern))

    def spans(self, words: Words) -> list[tuple[int, str, int, int, int]]:
        """(text, label, start, end, errors) of each notice, in characters of its text."""
        data, out = words.data.tobytes(), []
        for label, size, k, seeds, pattern in self.notices:
            near = set()
            for at, seed in seeds:
                hit = data.find(seed)
                while hit >= 0:
                    near.add(hit - at)
                    hit = data.find(seed, hit + 1)
            done = (-1, -1)
            for begin in sorted(near):
                text = int(np.searchsorted(words.offsets, min(max(begin, 0) + size // 2, len(data) - 1), "right")) - 1
                low, high = int(words.offsets[text]), int(words.offsets[text + 1])
                a, b = max(low, begin - 4 * k), min(high, begin + size + 4 * k)
                if a >= b or (text, begin) < (done[0], done[1]):
                    continue
                while data[a] & 0xC0 == 0x80:  # inside a character
                    a -= 1
                m = pattern.search(data[a:b].decode(errors="ignore"))
                if m:
                    start = len(data[low:a].decode(errors="ignore")) + m.start()
                    out.append((text, label, start, start + len(m[0]), sum(m.fuzzy_counts)))
                    done = (text, begin + size - k)
        return out


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
                  ) -> DataFrame:
    """Per document: ``n_words``, places of the phrases and their labels, and the notices found.

    ``first_word`` and ``last_word`` are the smallest and largest start of a
    phrase, counted in words from 0. ``notices`` lists label, start, end and
    errors. ``score`` is 1 where a phrase stands, else the share of characters
    that the best notice has right, else 0. A NULL text has no words.
    """
    kind = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
            f"labels string, score double, notices {SPAN}")
    search, lengths = NoticeSearch(notices), {}
    for notice, label in notices.items():
        lengths[label] = max(lengths.get(label, 0), len(notice))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], _WORD, _LOWER)
            n = batch.num_rows
            count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base = [set() for _ in range(n)]
            for phrase, label in phrases.items():
                hit = phrase_places(words, phrase)
                text = np.searchsorted(words.bounds, hit, "right") - 1
                at = hit - words.bounds[text]
                np.add.at(count, text, 1)
                np.minimum.at(first, text, at)
                np.maximum.at(last, text, at)
                for t in set(text.tolist()):
                    base[t].add(label)
            spans: list[list[dict]] = [[] for _ in range(n)]
            for text, *span in sorted(search.spans(words), key=lambda s: (s[0], s[2], s[1])):
                spans[text].append(dict(zip(("label", "start", "end", "errors"), span, strict=True)))
            score = [1.0 if b else max((1 - s["errors"] / max(s["end"] - s["start"], 1) for s in found), default=0.0)
                     for b, found in zip(base, spans, strict=True)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": words.counts, "n_base": count,
                "first_word": pa.array(first, mask=count == 0), "last_word": pa.array(last, mask=count == 0),
                "base_labels": [",".join(sorted(b)) for b in base],
                "labels": [",".join(sorted(b | {s["label"] for s in found}))
                           for b, found in zip(base, spans, strict=True)],
                "score": score,
                "notices": pa.array(spans, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                                                ("end", pa.int64()), ("errors", pa.int32())])))})

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(scan, kind)
