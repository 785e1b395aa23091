import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import tokenfiles
from tessera.session import new_path


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own(vocabulary, plain_ids):
    rng = random.Random(5)
    letters = "aab E'c\ndeZ019.,!  \t\n\r\x0b\x0c\x85\xa0\x1c\x00éßİıʼ²½ª“”—… ​　क़שׁ漢?-_<|>stmdrelv"
    known = tokenfiles.ByteLevelIds(vocabulary, "<u2")
    texts = ["".join(rng.choice(letters[:rng.choice([7, 12, 18, len(letters)])]) for _ in range(rng.randint(0, 14)))
             for _ in range(5000)]
    for text in [*texts, "I'm here.\n\nThey've 'said' it's", "<|endoftext|> a", "one  two", "a\n\n\nb", "don't, can't!'"]:
        assert np.frombuffer(known.encode(text), "<u2").tolist() == plain_ids(text), text


def test_files_hold_every_document_in_order(spark, vocabulary, plain_ids):
    # made-up texts: null, empty, blank, a long one, copies, and ids that are null or repeated
    texts = [None, "", " \n ", "word " * 60_000, "same text", "same text", "Grüße, 世界!", "end"]
    rows = [(i, t, "x") for i, t in enumerate(texts * 8)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = new_path(spark, "token-files")
    tokenfiles.write_token_files(docs, vocabulary, folder, 2)
    found = tokenfiles.read_token_files(spark, folder).orderBy("start").collect()

    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    expected = sorted((i or 0, n, zlib.crc32(np.array(ids, "<u4"))) for i, t, _ in rows for ids in [plain_ids(t) + [2]] for n in [len(ids)])
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in found) == expected

    files = tokenfiles.TokenFiles(folder)
    assert len(files) == len(rows)
    for i in (0, 1, 7, len(rows) - 1):
        assert len(files[i]) == found[i].n_tokens and zlib.crc32(files[i].astype("<u4")) == found[i].ids_crc32
    with pytest.raises(IndexError):
        files[len(rows)]


def test_no_documents_and_ids_that_are_text(spark, vocabulary):
    docs = spark.createDataFrame([("b", "two"), ("a", "one")], "doc_id string, text string")
    for part in (docs, docs.where(F.lit(False))):
        folder = new_path(spark, "token-files")
        tokenfiles.write_token_files(part, vocabulary, folder, 70_000)
        assert tokenfiles.TokenFiles(folder).index["id_type"] == "<u4"
        assert [r.doc_id for r in tokenfiles.read_token_files(spark, folder).orderBy("start").collect()] == sorted(
            r.doc_id for r in part.collect())
