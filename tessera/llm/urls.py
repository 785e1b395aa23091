"""URL filters: glob rules run together as one bit-parallel automaton.

A rule is a glob over the canonical URL, in which ``*`` stands for any text and
``?`` for any one byte.  All rules are packed into 64-bit words, one bit for each
position; one shift, two masks and an or advance every rule by one byte, for all
URLs of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import lower_ascii, map_texts

#: Separates host and path in the canonical form; no UTF-8 text holds this byte.
_CUT = 0xFF
_ANY, _STAR = -1, -2


@dataclass(frozen=True)
class SiteRule:
    """``site`` is a host and the start of a path, like ``example.org/es/``; it covers subdomains."""

    site: str
    allow: bool


#: Host words of gambling and adult sites, as globs over ``.host`` and the path.
BLOCKED_GLOBS = (".*casino*/*", ".*free-bets*/*", ".*adult*/*", ".*porn*/*", ".*poker*/*")


def glob_tokens(glob: str) -> list[int]:
    """A glob over ``.host/path``: its first slash separates host and path."""
    codes, cut = [], False
    for c in glob.encode():
        if c == 0x2F and not cut:
            codes.append(_CUT)
            cut = True
        codes.append({0x2A: _STAR, 0x3F: _ANY}.get(c, c))
    return codes


def site_tokens(site: str) -> list[int]:
    """The glob of a site rule: any subdomain, the host, then any path that starts like the rule's."""
    host, slash, path = site.partition("/")
    return [_STAR, *b".", *host.lower().encode(), _CUT, *(slash + path).encode(), _STAR]


class GlobAutomaton:
    """Multiword Shift-And simulation of several globs."""

    def __init__(self, globs: Sequence[list[int]]):
        plain = [[t for t in g if t != _STAR] for g in globs]
        size = sum(len(p) + 1 for p in plain)
        self.words = size // 64 + 1
        bits = {k: np.zeros(self.words * 64, bool) for k in ("first", "stay", "last")}
        step = np.zeros((256, self.words * 64), bool)
        at = 0
        self.last = []
        for glob in globs:
            # bit ``at`` stands for the state before the first byte, the next ones for each byte read
            bits["first"][at] = True
            for token in glob:
                if token == _STAR:
                    bits["stay"][at] = True
                    continue
                at += 1
                step[slice(None) if token == _ANY else token, at] = True
            self.last.append(at)
            at += 1
        pack = lambda x: np.packbits(x, axis=-1, bitorder="little").view("<u8")
        self.first, self.stay, self.step = pack(bits["first"]), pack(bits["stay"]), pack(step)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A (text, glob) table of which globs match which whole texts."""
        n = len(texts)
        sizes = np.fromiter(map(len, texts), np.int64, n)
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        flat = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        starts = np.cumsum(sizes) - sizes
        state = np.tile(self.first, (n, 1))
        for i in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -i, side="left"))
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.step[flat[starts[:live] + i]] | now & self.stay
        out = np.zeros((n, len(self.last)), bool)
        last = np.array(self.last, np.int64)
        out[order] = state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)
        return out


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, sites: Sequence[SiteRule], blocked: Sequence[str] = BLOCKED_GLOBS,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict`` for every page.

    The longest site rule that fits decides; of equal ones the first listed.
    Where none fits, ``verdict`` is block if a glob of ``blocked`` matches
    ``.host/path``, else allow.  For these globs an empty path is ``/``, as a home
    page may be written without it.  A null URL has an empty host and path.
    """
    site_globs = GlobAutomaton([site_tokens(s.site) for s in sites])
    blocked_globs = GlobAutomaton([glob_tokens(g) for g in blocked])
    by_length = sorted(range(len(sites)), key=lambda i: -len(sites[i].site))
    kind = pages.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (batch.column(c).to_pylist() for c in ("host", "path"))
            addresses = [b"." + h.encode("utf-8", "surrogatepass") + bytes([_CUT])
                         + p.encode("utf-8", "surrogatepass") for h, p in zip(hosts, paths)]
            found = site_globs.match(addresses)
            bad = blocked_globs.match([a if p else a + b"/" for a, p in zip(addresses, paths)]).any(axis=1)
            rules, verdicts = [None] * len(hosts), np.where(bad, "block", "allow").tolist()
            for i in np.flatnonzero(found.any(axis=1)).tolist():
                best = next(r for r in by_length if found[i, r])
                rules[i], verdicts[i] = sites[best].site, "allow" if sites[best].allow else "block"
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("host"), batch.column("path"), pa.array(rules, pa.string()),
                 pa.array(verdicts, pa.string())], [key, "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return map_texts(rows, run, f"`{key}` {kind}, host string, path string, rule string, verdict string")
