"""Token ids of a corpus as flat binary files that a training job maps into memory.

A folder holds, for every part of the corpus in ascending order of ``doc_id``:

- ``<part>.tokens``: the ids of all its documents one after another, as little-endian
  unsigned integers of 16 bits, or of 32 where the vocabulary needs them;
- ``<part>.offsets``: where each document ends within the part, as unsigned 64-bit integers;
- ``<part>.ids``: the documents' ids, as an Arrow file;

and ``index.json``, which names the parts with their sizes and their bases: how many
tokens and documents lie before each, the running sums of the sizes.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import map_texts, text_slices

INDEX = "index.json"
#: Words whose ids a worker remembers, and the longest of them.
_CACHE_WORDS, _CACHE_CHARS = 800_000, 48


#: ASCII marks that end a word; an apostrophe may belong to what follows it.
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
#: Blanks that make a text irregular: anything but one blank, or up to two line ends, between words.
_IRREGULAR = ("  ", " \n", "\n ", "\n\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))


class ByteLevelIds(dict):
    """Token ids of words as bytes, for byte-level vocabularies, remembered per worker.

    Such a vocabulary cuts a text into runs of letters, digits or marks, each with the
    blank before it, and merges bytes within each run alone.  A text with single blanks
    between its words can thus be cut there, and each distinct word is encoded once.
    Any other text goes to the tokenizer whole.  Names of special tokens within a text
    count as ordinary text.

    A key is a word after a blank; one that starts a text or a line has the mark
    ``\\r`` or ``\\n`` in front.
    """

    def __init__(self, path: str, kind: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: visible(chr(c))[0][0] for c in range(0x250) if chr(c).isalpha() or c == 32}
        width = np.dtype(kind).itemsize
        self.bytes_of = [i.to_bytes(width, "little") for i in range(self.tokenizer.get_vocab_size())]

    def _ask(self, text: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, self.tokenizer.encode(text, add_special_tokens=False).ids))

    def __missing__(self, word: str) -> bytes:
        if (stem := word.rstrip(_MARKS)) != word and stem[-1:].isalpha():
            return self[stem] + self["\r" + word[len(stem):]]
        if word[:1] == "\n" != word:
            return self["\n"] + self["\r" + word[1:]]
        text = word[1:] if word[:1] == "\r" else word if word == "\n" else " " + word
        if text.strip(" ").isalpha() and max(text) < "\u0250":
            ids = b"".join([self.bytes_of[t.id] for t in self.merge(text.translate(self.letters))])
        else:
            ids = self._ask(text)
        if len(word) <= _CACHE_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > _CACHE_WORDS:
            # common words come early in any text, so the oldest entries are worth most
            oldest = list(islice(self.items(), _CACHE_WORDS // 2))
            self.clear()
            self.update(oldest)
        if text[0] in " \n" or text[-1] in " \n" or any(map(text.__contains__, _IRREGULAR)):
            return self._ask(text)
        return b"".join(map(self.__getitem__, ("\r" + text.replace("\n", " \n")).split(" ")))


_WORKER: dict[tuple[str, str], ByteLevelIds] = {}


def _id_type(tokenizer: str, end_id: int) -> str:
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) into binary files in ``folder``.

    ``tokenizer`` is a byte-level vocabulary file of the ``tokenizers`` library.  Every
    document's ids end with ``end_id``; a null or empty text has only that.  Documents
    lie in ascending order of ``doc_id``, nulls first, rows with one id by a hash of
    their texts.  ``folder`` must be new and in storage that all executors share.

    Each task writes files under names of its own and the index lists those of the
    tasks that Spark has accepted, so a task that runs twice does no harm.
    """
    kind = _id_type(tokenizer, end_id)
    end = np.array([end_id], kind).tobytes()
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer, kind)
        chunks = _WORKER.get(key) or _WORKER.setdefault(key, ByteLevelIds(*key))
        slices = text_slices(batches)
        first = next(slices, None)
        if first is None:
            return
        fs, root = FileSystem.from_uri(folder)
        part, n_docs, n_bytes = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}", 0, 0
        with fs.open_output_stream(f"{root}/{part}.tokens") as tokens, fs.open_output_stream(
                f"{root}/{part}.offsets") as offsets, pa.ipc.new_file(
                fs.open_output_stream(f"{root}/{part}.ids"), pa.schema([first.schema.field("doc_id")])) as ids:
            for piece in chain([first], slices):
                lines = [chunks.encode(t) + end for t in piece.column("text").to_pylist()]
                ends = n_bytes + np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))
                tokens.write(b"".join(lines))
                offsets.write((ends // len(end)).astype("<u8").tobytes())
                ids.write_batch(piece.select(["doc_id"]))
                n_docs, n_bytes = n_docs + len(lines), int(ends[-1])
        yield pa.RecordBatch.from_pydict({
            "order": pa.array([TaskContext.get().partitionId()], pa.int32()), "part": [part],
            "n_docs": pa.array([n_docs], pa.int64()), "n_tokens": pa.array([n_bytes // len(end)], pa.int64())})

    keys = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    # one row for each file written
    parts = sorted(map(tuple, map_texts(ordered, run, "order int, part string, n_docs long, n_tokens long").collect()))
    names, docs_in, tokens_in = zip(*[p[1:] for p in parts], strict=True) if parts else ((), (), ())
    bases = zip(accumulate(docs_in, initial=0), accumulate(tokens_in, initial=0))
    index = {"id_type": kind, "doc_id": docs.schema["doc_id"].dataType.simpleString(), "parts": [
        {"part": p, "n_docs": d, "n_tokens": t, "first_doc": b, "first_token": s}
        for p, d, t, (b, s) in zip(names, docs_in, tokens_in, bases)]}
    with fs.open_output_stream(f"{root}/{INDEX}") as out:
        out.write(json.dumps(index, indent=1).encode())


def _mapped(fs: FileSystem, path: str) -> pa.Buffer:
    """The bytes of a file: mapped into memory where the storage is a mounted folder, else read."""
    source = pa.memory_map(path) if isinstance(fs, LocalFileSystem) else fs.open_input_file(path)
    return source.read_buffer()


class TokenFiles:
    """Random access to the documents of a folder that ``write_token_files`` made.

    ``files[i]`` is the array of token ids of document ``i``, counted over all parts;
    only the pages it touches are read.
    """

    def __init__(self, folder: str):
        self.fs, self.root = FileSystem.from_uri(folder)
        with self.fs.open_input_file(f"{self.root}/{INDEX}") as file:
            self.index = json.loads(file.read())
        self.first = [p["first_doc"] for p in self.index["parts"]]
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __len__(self) -> int:
        return sum(p["n_docs"] for p in self.index["parts"])

    def part(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of part ``k`` and the offsets of its documents, one more than there are."""
        if k not in self.open:
            path = f"{self.root}/{self.index['parts'][k]['part']}"
            ends = np.frombuffer(_mapped(self.fs, f"{path}.offsets"), "<u8").astype(np.int64)
            self.open[k] = (np.frombuffer(_mapped(self.fs, f"{path}.tokens"), self.index["id_type"]),
                            np.concatenate([[0], ends]))
        return self.open[k]

    def doc_ids(self, k: int) -> pa.Table:
        """The ids of the documents of part ``k``."""
        return pa.ipc.open_file(_mapped(self.fs, f"{self.root}/{self.index['parts'][k]['part']}.ids")).read_all()

    def __getitem__(self, i: int) -> np.ndarray:
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = bisect_right(self.first, i) - 1
        tokens, offsets = self.part(k)
        return tokens[offsets[i - self.first[k]]:offsets[i - self.first[k] + 1]]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is taken over the
    ids as little-endian unsigned 32-bit integers, whatever the files' own width.
    """
    index = TokenFiles(folder).index
    parts, schema = len(index["parts"]), f"doc_id {index['doc_id']}, start long, n_tokens long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TokenFiles(folder)
        for k in (k for batch in batches for k in batch.column("id").to_pylist()):
            tokens, offsets = files.part(k)
            at = 0
            for batch in files.doc_ids(k).to_batches():
                ends = offsets[at:at + batch.num_rows + 1]
                at += batch.num_rows
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "start": pa.array(ends[:-1] + files.index["parts"][k]["first_token"]),
                    "n_tokens": pa.array(np.diff(ends)), "ids_crc32": pa.array(sums, pa.int64())})

    return map_texts(spark.range(0, parts, 1, max(parts, 1)), run, schema)
