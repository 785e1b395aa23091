"""License notices in texts: exact phrases and short notices with a few typing errors.

A notice with at most k edits, cut into k + 1 pieces, always keeps one piece
unchanged.  The pieces are searched exactly; around each hit the ``regex`` library
matches the whole notice with a bounded number of errors and gives its span.  The
words that tell one license from another tolerate fewer errors than lie between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.texts import map_texts, text_slices


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, the label it gives and the edits it tolerates.

    ``deciding`` pairs words of the phrase, in their order, with the pattern that must stand for them.
    """

    phrase: str
    label: str
    edits: int = 0
    deciding: tuple[tuple[str, str], ...] = ()

    def pattern(self) -> str:
        """The most similar text; each part between deciding words may have all the edits."""
        parts, rest = [], self.phrase
        for words, pattern in (*self.deciding, ("", "")):
            before, _, rest = rest.partition(words) if words else (rest, "", "")
            parts += [f"(?:{regex.escape(before, literal_spaces=True)}){{e<={self.edits}}}" if before else "", pattern]
        return "(?be)" + "".join(parts)


#: Phrases that count only when their words stand exactly.
PHRASES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl"),
    Notice("all rights reserved", "reserved"),
)

#: A name of three letters is told from longer words by its ends; a blank there may be missing.
_MIT = ("mit", r"(?<= |the)(?:mit){e<=1}(?= |lic)")
#: Apple's name is three edits away.
_APACHE = ("apache", r"(?:apache){e<=2}")
#: Version 2 with or without its zero, but no other number before or after the point.
_VERSION_2 = ("2 0", r"(?<![0-9])(?<![0-9] )2(?! ?[1-9] )(?: 0){e<=2}")
_MOZILLA = ("mozilla", r"(?:mozilla){e<=3}")

#: Short notices that may be misspelt.
NOTICES = (
    Notice("released under the mit license", "mit", 3, (_MIT,)),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("licensed under the apache license version 2 0", "apache-2.0", 4, (_APACHE, _VERSION_2)),
    Notice("licensed under the gnu general public license", "gpl", 4),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 6),
    Notice("this work is licensed under a creative commons attribution", "cc-by", 5),
    Notice("subject to the terms of the mozilla public license", "mpl", 4, (_MOZILLA,)),
    Notice("all rights reserved", "reserved", 2),
)

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))


def plain_words(text: str | None) -> str:
    """Lower-case words of letters, digits and non-ASCII characters, each between two blanks."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split() if text else []
    return (b" " + b" ".join(words) + b" ").decode("utf-8", "surrogatepass") if words else " "


class NoticeSearch:
    """Finds phrases and notices in the plain words of a text."""

    def __init__(self, phrases: tuple[Notice, ...], notices: tuple[Notice, ...]):
        self.notices = [*phrases, *notices]
        self.exact = len(phrases)
        self.patterns = [regex.compile(n.pattern()) for n in self.notices]
        self.seeds: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(self.notices):
            phrase = f" {notice.phrase} " if i < self.exact else notice.phrase
            cuts = [len(phrase) * k // (notice.edits + 1) for k in range(notice.edits + 2)]
            for low, high in zip(cuts, cuts[1:]):
                self.seeds.setdefault(phrase[low:high], []).append((i, low))

    def places(self, line: str) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, edits) of every occurrence, in characters of ``line``."""
        near: dict[int, list[int]] = {}
        for seed, owners in self.seeds.items():
            at = line.find(seed)
            while at >= 0:
                for i, low in owners:
                    near.setdefault(i, []).append(at - low)
                at = line.find(seed, at + 1)
        found = []
        for i, starts in near.items():
            notice = self.notices[i]
            if i < self.exact:
                found += [(i, s + 1, s + 1 + len(notice.phrase), 0) for s in starts]
                continue
            done = -1
            for start in sorted(starts):
                low, high = max(done, start - notice.edits, 0), start + len(notice.phrase) + 2 * notice.edits
                if low < high and start + notice.edits >= done and (hit := self.patterns[i].search(line, low, high)) \
                        and sum(hit.fuzzy_counts) <= notice.edits:
                    found.append((i, hit.start(), hit.end(), sum(hit.fuzzy_counts)))
                    done = hit.end()
        return found


def _blanks_before(line: str, places: set[int]) -> dict[int, int]:
    """How many blanks lie before each place, counted in one pass."""
    found, at, blanks = {}, 0, 0
    for place in sorted(places):
        blanks += line.count(" ", at, place)
        found[place], at = blanks, place
    return found


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """License labels and places for every document.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of exact phrases),
    ``first_word`` and ``last_word`` (their least and greatest first word, from 0),
    ``base_labels`` and ``labels`` (sorted, comma-joined, without repeats),
    ``score`` (the closest notice: 1 less its edits per character, else 0) and
    ``places``, the word spans of all finds with their label and edits.  Null and
    empty texts have no words and no labels.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("edits", pa.int32())])

    def row(text: str | None, search: NoticeSearch) -> tuple:
        line = plain_words(text)
        spans = [(i, start, start + (line[start] == " "), end, edits) for i, start, end, edits in search.places(line)]
        blanks = _blanks_before(line, {place for _, _, first, end, _ in spans for place in (first, end)})
        found = [(i, blanks[first] - 1, blanks[end] - 1, edits, end - start) for i, start, first, end, edits in spans]
        base = [first for i, first, *_ in found if i < search.exact]
        labels = [sorted({search.notices[i].label for i, *_ in found if i < most})
                  for most in (search.exact, len(search.notices))]
        score = max((1 - edits / max(size, 1) for *_, edits, size in found), default=0.0)
        spans = [{"label": search.notices[i].label, "first": first, "last": last, "edits": edits}
                 for i, first, last, edits, _ in sorted(found, key=lambda f: (f[1], f[0]))]
        return (line.count(" ") - 1, len(base), min(base, default=None), max(base, default=None),
                ",".join(labels[0]), ",".join(labels[1]), max(0.0, score), spans)

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(place)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(phrases, notices)
        for part in text_slices(batches):
            rows = [row(text, search) for text in part.column("text").to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *names])

    return map_texts(docs.select("doc_id", "text"), run,
                     f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, score double, places array<struct<label:string,first:bigint,last:bigint,edits:int>>")
