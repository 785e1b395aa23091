import collections
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (contamination, contexttree, fingerprints, languages, licenses, lines, packing, quality, texts,
                         urls, warc)

# Made-up texts: null, empty, blank, marks only, one word, odd blanks, a very long word and a long text.
ODD = [None, "", " \n\t ", "$$$ !!", "word", "a\x0bb\x0cc d", "x" * 70_000, "one two three four five\n" * 5000, "", None]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet")).cache()


def docs_of(spark, rows, **more):
    columns = "doc_id long, text string" + "".join(f", `{c}` string" for c in more)
    return spark.createDataFrame([(i, t, *more.values()) for i, t in enumerate(rows)], columns)


def test_languages_are_found_in_held_out_documents(corpus):
    held_out = texts.id_remainder(F.col("doc_id"), 3) == 1
    model = languages.learn_languages(corpus.where(~held_out))
    found = languages.detect_languages(corpus.where(held_out), model).join(corpus, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


def test_texts_without_letters_are_undetermined(spark, corpus):
    model = languages.learn_languages(corpus.limit(100))
    rows = languages.detect_languages(docs_of(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False] * 4 + [True] * 2
    assert all(0 <= r.score <= 1 for r in rows)
    none = languages.learn_languages(corpus.limit(0))
    assert {r.lang_pred for r in languages.detect_languages(docs_of(spark, ["a b c"]), none).collect()} == {"und"}


def _simhash(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in [*ODD[:6], "A b C d e f", "same same same same same", "é É x y z"]:
        assert fingerprints.simhash(text, 4) == _simhash(text, 4)


def test_near_links_connect_exactly_what_is_near(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, 1, (1 << 64) - 1}
    for _ in range(400):  # a dense group and chains that leave it
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p
    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 4:
                label[root(b)] = root(a)
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    for rows in (16384, 20):  # whole cells, and cells cut into parts
        links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.near_links(table, 4, rows).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        found = {p: p for p in prints}

        def top(p):
            while found[p] != p:
                p = found[p]
            return p
        for a, b in links:
            found[top(a)] = top(b)
        groups = lambda f: sorted(sorted(g) for g in _groups(prints, f))
        assert groups(top) == groups(root)


def _groups(items, key):
    out = collections.defaultdict(list)
    for x in items:
        out[key(x)].append(x)
    return out.values()


def test_copies_share_a_group_and_one_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = docs_of(spark, [*ODD, text, text, text.replace("w7 ", "v7 "), "something else entirely here"], component="clash")
    rows = {r.doc_id: r.component_id for r in fingerprints.near_duplicates(docs, 4, 4).collect()}
    assert rows[0] == rows[1] == rows[2] == rows[9] == 0 and rows[10] == rows[11] == rows[12] == 10
    kept = fingerprints.keep_one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns and {10, 13} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (11, 12)").count() == 0
    assert fingerprints.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_edited_passages_are_found_and_others_are_not(spark):
    rng = random.Random(2)
    words = ["alpha", "river", "stone", "quiet", "seven", "market", "yellow", "under", "paper", "cloud"]
    make = lambda n: " ".join(rng.choice(words) + str(rng.randrange(90)) for _ in range(n))
    passages = [make(30), make(25), make(40)]
    edited = passages[1][:60] + "X" + passages[1][63:120] + "qq" + passages[1][120:]
    docs = docs_of(spark, [*ODD, make(50) + " " + passages[0].upper() + "!! " + make(9), edited, make(500), passages[2][:60]], item_id="x")
    bench = spark.createDataFrame([(i, p) for i, p in enumerate([*passages, None, "", "the"])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.contaminated_documents(docs, bench).collect()}
    assert set(found) == {(10, 0), (11, 1)} and found[10, 0].edits == 0 and 0 < found[11, 1].edits <= 6
    line = contamination.plain(edited)
    assert regex.fullmatch(f"(?b)(?:{passages[1]}){{e<=6}}", line[found[11, 1].start:found[11, 1].end].decode())
    kept = contamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [*range(10), 12, 13]
    assert contamination.contaminated_documents(docs, bench.limit(0)).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(4)
    pool = [f"  Line Number {i} of the pool\t" for i in range(40)] + ["short", "", "É" * 9, "É" * 10]
    rows = [*ODD, *("\n".join(rng.choice(pool) for _ in range(rng.randrange(12))) for _ in range(150))]
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    owner = {}
    for i, text in enumerate(rows):
        for x in (text or "").split("\n"):
            owner.setdefault(key(x), i)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs_of(spark, rows), counts=True).collect()}
    for i, text in enumerate(rows):
        old = (text or "").split("\n")
        kept = [x for x in old if len(key(x)) < 10 or owner[key(x)] == i]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(old), len(old) - len(kept))
    assert got[0].text is None


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64))
    assert sorted(lines.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    assert len(lines.PerfectHash.build(keys[:0]).slots(keys)) == len(keys)


def test_packed_ids_round_trip(spark, corpus, vocabulary):
    rows = [*ODD, "Don't stop: İstanbul, Å é 12ab3 <|endoftext|> ﬁ!!", *(r.text for r in corpus.limit(200).collect())]
    packed = packing.pack_documents(docs_of(spark, rows), vocabulary, keep_ids=True).cache()
    tokenizer, ids = Tokenizer.from_file(vocabulary), collections.defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += r.ids
    for i, text in enumerate(rows):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sizes = [len(r.ids) for r in packing.sequences(packed).collect()]
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
    ends = packed.selectExpr("sequence_id", "offset + length as place").unionByName(packed.selectExpr("sequence_id", "offset as place"))
    assert ends.groupBy("sequence_id", "place").count().where("count = 1 and place > 0").count() == len(sizes)


def test_plans_use_every_piece_once():
    rng = np.random.default_rng(7)
    for capacity in (10, 64, 300):
        available = np.r_[0, rng.integers(0, 9, capacity)]
        used = np.zeros(capacity + 1, int)
        for times, sizes in packing.plan_sequences(available, capacity):
            assert sum(sizes) <= capacity
            for n in sizes:
                used[n] += times
        assert (used == available).all()


def test_tree_weights_are_those_of_the_recursion(spark):
    text = "abracadabra abracadabra"
    counts = contexttree.corpus_counts(docs_of(spark, [text]), F.lit(True), 2).where("kind = 0").drop("kind")
    levels = contexttree.weighted_levels(counts, 2)
    nodes = {(d, r.key): r for d, level in enumerate(levels) for r in level.collect()}
    coded, seen = b"\n\n" + text.encode() + b"\n", collections.defaultdict(lambda: [0, 0])
    for i in range(2, len(coded)):
        for d in range(3):
            for b in range(8):
                seen[d, coded[i - d:i], (coded[i] | 256) >> (8 - b)][coded[i] >> (7 - b) & 1] += 1
    log_kt = lambda z, o: math.lgamma(z + .5) + math.lgamma(o + .5) - math.lgamma(z + o + 1) - math.log(math.pi)

    def weighted(d, context, prefix):
        own = log_kt(*seen[d, context, prefix])
        if d == 2:
            return own
        longer = sum(weighted(*k) for k in list(seen) if k[0] == d + 1 and k[1][1:] == context and k[2] == prefix)
        return math.log((math.exp(own) + math.exp(longer)) / 2)
    assert len(nodes) == len(seen)
    for (d, context, prefix), (zeros, ones) in list(seen.items()):
        node = nodes[d, int.from_bytes(context) << 8 | prefix]
        share = 1 if d == 2 else math.exp(log_kt(zeros, ones) - math.log(2) - weighted(d, context, prefix))
        assert node.n == zeros + ones and abs(node.one - (ones + .5) / (node.n + 1)) < 1e-6 and abs(node.own - share) < 1e-5


def test_scores_and_word_baseline(spark):
    rng = random.Random(1)
    say = lambda: " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "again"]) for _ in range(60))
    training, rows = [say() for _ in range(60)], [*ODD, say(), "zqx jvk wpf qqz", say().upper()]
    docs, teaches = docs_of(spark, [*rows, *training]), F.col("doc_id") >= len(rows)
    found = {r.doc_id: r for r in contexttree.score_texts(docs, teaches, bits=16).collect()}
    count = collections.Counter(w for t in training for w in [*t.split(), "\n"])
    total = sum(count.values())
    for i, text in enumerate(rows):
        words = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "\n"]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert found[10].bits_per_byte < 1.5 < found[11].bits_per_byte
    # a table too small for most sequences changes no score
    for r in contexttree.score_texts(docs, teaches, bits=4).collect():
        assert math.isclose(r.score, found[r.doc_id].score, rel_tol=1e-5)
    untaught = contexttree.score_texts(docs_of(spark, ["a b"]), F.lit(False), bits=16).first()
    assert untaught.n_known == 0 and math.isclose(untaught.bits_per_byte, 8, rel_tol=1e-6)


def test_rows_with_one_id_are_scored_apart(spark):
    rows = [(7, "the cat sat"), (7, "the dog"), (None, "a mat"), (None, None), (7, "the dog"), (8, "the cat sat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contexttree.score_texts(docs, F.lit(True), bits=4).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 3), (7, 3), (7, 3), (7, 4), (8, 4)]
    same = [r.score for r in found if r.n_tokens == 4]
    assert math.isclose(*same, rel_tol=1e-5)


def test_costs_mix_all_depths(spark):
    """Every byte's cost equals the mix of its contexts' estimates, from the longest seen to the empty one."""
    docs = docs_of(spark, ["abracadabra abra", "cab abba zebra"])
    grams = contexttree.corpus_counts(docs, F.col("doc_id") == 0, 2).where("kind = 0").drop("kind").cache()
    levels = contexttree.weighted_levels(grams.where("seen > 0"), 2)
    nodes = {(d, r.key): r for d, level in enumerate(levels) for r in level.collect()}
    costs = {r.key: r.cost for r in contexttree.sequence_costs(grams, contexttree.mixed_levels(levels)).collect()}
    assert len(costs) == grams.count()
    for key, cost in costs.items():
        byte, context, expected = key & 255, key >> 8, 0.0
        for i in range(8):
            prefix, mixed = (byte | 256) >> (8 - i), None
            for d in (2, 1, 0):
                node = nodes.get((d, (context & ((1 << 8 * d) - 1)) << 8 | prefix))
                if node:
                    mixed = node.one if mixed is None else node.own * node.one + (1 - node.own) * mixed
            mixed = 0.5 if mixed is None else mixed
            expected += math.log10(mixed if byte >> (7 - i) & 1 else 1 - mixed)
        assert math.isclose(cost, expected, rel_tol=1e-9)


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(3)
    rows = [*ODD, *(" ".join(rng.choice("abc#") * rng.randint(1, 3) for _ in range(rng.randrange(60))) for _ in range(80)),
            "same line here\n\n same line here\nsame line here"]
    got = {r.doc_id: r for r in quality.judge_quality(docs_of(spark, rows, kept="clash")).collect()}
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.kept and r.base_failed)


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(6)
    globs = ["".join(rng.choice("ab*?/") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    names = ["".join(rng.choice("ab/") for _ in range(rng.randrange(12))) for _ in range(300)]
    one_cut = lambda x: x.encode().replace(b"/", b"\xff/", 1)
    found = urls.GlobAutomaton([urls.glob_tokens(g) for g in globs]).match([one_cut(n) for n in names])
    for j, glob in enumerate(globs):
        # "*" and "?" stand for bytes, of which the cut is one
        pattern = re.compile(one_cut(glob).replace(b"*", b".*").replace(b"?", b"."), re.S)
        assert [bool(pattern.fullmatch(one_cut(n))) for n in names] == found[:, j].tolist()


def test_longest_site_rule_decides(spark):
    rules = [urls.SiteRule("org/", True), urls.SiteRule("example.org/es/", False)]
    cases = {"https://a.example.org/es/1": "block", "http://EXAMPLE.ORG/en?x": "allow", "http://casino.org/": "allow",
             "http://my-casino.com/x": "block", "http://xorg/": "allow", "no address": "allow", "": "allow", None: "allow"}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = urls.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == list(cases.values())
    assert [r.rule for r in rows] == ["example.org/es/", "org/", "org/"] + [None] * 5 and rows[1].host == "example.org"


def test_home_pages_without_a_slash_are_judged(spark):
    cases = {"http://my-casino.com": "block", "http://my-casino.com?x=1": "block", "http://my-casino.com#top": "block",
             "http://plain.com": "allow", "http://casino.org": "block", "http://casino.org/": "allow"}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rows = urls.judge_urls(pages, [urls.SiteRule("org/", True)]).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == list(cases.values())
    assert [r.path for r in rows] == [""] * 5 + ["/"] and [r.rule for r in rows] == [None] * 5 + ["org/"]
    assert urls.judge_urls(pages, [], []).where("verdict = 'allow'").count() == len(cases)


def test_license_notices_with_typing_errors(spark):
    rows = [*ODD, "x (CC-BY) All rights, reserved. General Public License", "Relaesed under the MIT Licence", "accc bye all right",
            "all rights reserved all rights reserved"]
    got = [r for r in licenses.scan_licenses(docs_of(spark, rows, labels="clash")).orderBy("doc_id").collect()]
    assert all(r.labels == "" and r.n_base == 0 and r.first_word is None and r.score == 0 for r in got[:10])
    assert (got[10].base_labels, got[10].n_base, got[10].first_word, got[10].last_word) == ("cc-by,gpl,reserved", 3, 1, 6)
    assert (got[11].base_labels, got[11].labels) == ("", "mit") and 0.85 < got[11].score < 1 and got[12].labels == ""
    assert (got[13].n_base, got[13].last_word) == (2, 3) and got[7].n_words == 25_000


def test_deciding_words_tell_licenses_apart():
    search = licenses.NoticeSearch(licenses.PHRASES, licenses.NOTICES)

    def labels(text):
        return {search.notices[i].label for i, *_ in search.places(licenses.plain_words(text))}
    # made-up notices: other names and versions, then misspelt ones
    for name in ("GPL", "BSD", "ISC", "MPL", "NIST", "permit"):
        assert labels(f"Released under the {name} license.") == set()
    for name in ("Apache License, Version 1.1", "Apache License, Version 1.0. 2 files", "Apple License, Version 2.0"):
        assert labels(f"Licensed under the {name}") == set()
    assert labels("subject to the terms of the Nokia Public License") == set()
    for text in ("released under the mitt license", "Relaesed under the MIT Licence", "released under themit license"):
        assert labels(text) == {"mit"}
    for name in ("Apahce License, Version 2.0", "Apache Licence, Version 2", "Apache License, Version 2.0. 1 file"):
        assert labels(f"Licensed under the {name}") == {"apache-2.0"}
    # each part is within its bound, the whole notice is not
    assert labels("relaesed undr the mit licenze") == labels("relaesed udner the mit lisence") == set()


def test_archive_derivatives_round_trip(spark, tmp_path):
    page = "<title>A &amp; B</title><script>x()</script><p>Grüße <b>all</b><p><a href='/next'>on</a>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Own: 1\r\n\r\n{page}"
    record = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\n"
              f"WARC-Payload-Digest: {warc.digest(page.encode())}\r\nContent-Length: {len(http.encode())}\r\n\r\n{http}")
    rows = [(1, record.encode()), (2, None), (3, b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"), (4, b"noise")]
    made = warc.build_derivatives(spark.createDataFrame(rows, "page_id long, record binary"), "page_id").cache()
    meta, text = made.orderBy("type", ascending=False).collect()
    assert (text.page_id, text.refers_to, text.content) == (1, "<urn:uuid:1>", "A & B\nGrüße all\non")
    assert text.source_digest == meta.source_digest == "sha1:" + warc.digest(page.encode())[5:]
    assert {"http-header-x-own: 1", "outlink: /next", "payload-digest-valid: true"} <= set(meta.content.splitlines())
    warc.write_records(made, str(tmp_path / "out"))
    back = [r.record.decode() for r in warc.read_records(spark, str(tmp_path / "out")).collect()]
    assert len(back) == 2 and all(any(text.split("\r\n", 1)[1] in b + "\r\n" for b in back) for text in (meta.record, text.record))


def test_short_passages_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Two words"), (2, "x"), (3, "two WORDS!"), (4, ""), (5, None)], "item_id int, text string")
    docs = docs_of(spark, ["Here: two words, twice: two words", "two wordsmiths", "two  words", "ax xa", "x", None, ""])
    found = contamination.contaminated_documents(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 0, 5, 14), (0, 3, 0, 5, 14), (2, 1, 0, 0, 9), (2, 3, 0, 0, 9), (4, 2, 0, 0, 1)]
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 3, 5, 6]


def test_short_texts_need_no_high_language_score(corpus):
    model = languages.learn_languages(corpus)
    first_words = corpus.where("text rlike '[a-z]'").withColumn("text", F.regexp_extract("text", "[a-z]+", 0))
    assert languages.keep_languages(first_words, model, 0.05).count() == first_words.count()


def test_packing_ids_of_letters_that_come_apart(vocabulary):
    rng = random.Random(3)
    tokenizer, known = Tokenizer.from_file(vocabulary), packing.ChunkIds(vocabulary)
    # Turkish, Hindi, Hebrew and accented letters, whole and with combining marks
    letters = "aGELDİıŞğéÉñü\u0301\u0308क\u093cखशׁבג.,!?-'\"() 12"
    texts = ["GELDİ.", "क़,", "שׁ,"] + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(20_000)]
    wrong = [t for t in texts if np.frombuffer(known.encode(t), "<u4").tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert not wrong, wrong[:5]


def test_payload_digests_are_checked_by_their_algorithm():
    sha1, sha256 = hashlib.sha1(b"page").digest(), hashlib.sha256(b"page").hexdigest()
    for named in (warc.digest(b"page"), warc.digest(b"page").lower(), "sha1:" + sha1.hex(), "SHA-256:" + sha256, "sha256:" + sha256.upper()):
        assert warc.digest_valid(named, b"page") == "true" and warc.digest_valid(named, b"other") == "false"
    assert {warc.digest_valid(named, b"page") for named in (None, "", "sha1:", "crc32:00", sha256)} == {"unknown"}


def test_a_long_text_full_of_notices_is_scanned_in_one_pass(spark):
    # made-up text: one phrase 32,000 times
    text = "all rights reserved, " * 32_000
    started = time.monotonic()
    row = licenses.scan_licenses(docs_of(spark, [text])).first()
    assert (row.n_base, row.first_word, row.last_word, row.n_words) == (32_000, 0, 95_997, 96_000)
    assert time.monotonic() - started < 20
