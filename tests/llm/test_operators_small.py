"""Corpus operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cinelytics.llm import byte_bpe, exact_dedup, jobs, licences, packing, quality_classifier, repetition, simhash, suffix_dedup, suffix_order, token_shards, url_filter
from cinelytics.llm.encoding import library_encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "the quick brown fox jumps over the lazy dog near the old mill by the river, twice a day. "


def invented_texts(seed: int = 3) -> list[str | None]:
    """Made-up texts: odd ones, copies with other white space, near copies and a shared passage."""
    pick = random.Random(seed)
    sounds = ["an", "tor", "é", "li", "mo", "ß", "ka", "re", "日", "x1"]
    word = lambda: "".join(pick.choice(sounds) for _ in range(pick.randint(1, 4)))
    prose = [" ".join(word() for _ in range(pick.randint(30, 400))) for _ in range(24)]
    near = [p.replace(" ", "  ", 3) + "." for p in prose[:4]]
    shared = [prose[5][:60] + PASSAGE + prose[6][:80], PASSAGE + "end", "é" + PASSAGE, prose[7] + "\n" + PASSAGE]
    odd = [None, "", " ", "\n\t", "a", "a b c", "one line\none line\none line\n\n", "<|endoftext|> it's", "ab" * 3000, "x " * 900, "a\u00a0 b \u3000c\x1c d", "ab cd ab cd " * 40]
    return [*prose, *near, *shared, *odd, prose[0], prose[0], "\t" + prose[1], *odd[:4]]


@pytest.fixture(scope="module")
def rows():
    texts = invented_texts()
    ids = list(range(3, 3 + 2 * len(texts), 2))
    random.Random(1).shuffle(ids)
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, t, "en", "clash", "clash", 5) for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, fingerprint string, length string, n_bytes int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame) -> dict:
    found = {row["doc_id"]: row for row in frame.collect()}
    assert len(found) == frame.count()
    return found


def token_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(token_shards.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_encoder_equals_the_library():
    """Made-up texts with many kinds of white space, in batches that share one cache."""
    from tokenizers import Tokenizer

    content = token_shards.tokenizer_file()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    pick = random.Random(5)
    gaps = [" ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\u00a0", "\u180e", "\u200b", "\u3000", "\ufeff"]
    parts = ["Mill", "river", "\u00e9", "\u65e5\u672c", "'s", "12", "...", "a", "<|endoftext|>", "\u0301", "x "]
    batches = [["River one", "\u00a0 Mill two", "Boat three", "Stone four"]]
    batches += [["".join(pick.choice(gaps if pick.random() < 0.4 else parts) for _ in range(pick.randint(0, 9))) for _ in range(15)] for _ in range(800)]
    for texts in batches:
        for text, raw in zip(texts, library_encoder(content).encode(texts)):
            assert np.frombuffer(raw, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_exact_duplicates(docs, rows, empty):
    found = by_id(exact_dedup.exact_duplicates(docs, lanes=2))
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i))
    assert len(found) == len(rows)
    for content, members in groups.items():
        for _, i in members:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (min(members)[1], len(members), i == min(members)[1])
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_rows_without_id_stay_only_among_themselves(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "ab"), (None, "c"), (None, "c")], "doc_id long, text string")
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()) == {(None, 4, False): 1, (4, 4, True): 1, (None, None, True): 2}


def test_packing(docs, rows, empty):
    size = 64
    pieces = packing.pack_documents(docs, size=size).collect()
    own, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        places[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        ids, cut = token_ids(text) + [0], sorted(own[i], key=lambda p: p.piece)
        assert [p.piece for p in cut] == list(range(-(-len(ids) // size)))
        assert all(p.length == size for p in cut[1:]) and sum(p.length for p in cut) == len(ids)
        assert all(np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length] for p in cut)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= size
    total = sum(p.length for p in pieces)
    assert len(places) <= -(-total // size) + 2
    assert packing.pack_documents(empty).count() == 0


def test_packing_job_has_checksums_of_the_ids(docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.best_fit_packing(docs.sparkSession, str(tmp_path))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ids = {i: token_ids(text) + [0] for i, text in rows}
    assert all(p.ids_crc32 == checksum(ids[p.doc_id][p.start : p.start + p.length]) for p in found.collect())


def test_packing_plan_is_close_to_the_bound():
    lengths = np.random.default_rng(5).integers(1, 2049, 20_000)
    histogram = np.bincount(lengths, minlength=2049)
    places = packing.plan_places(histogram, 2048)
    sequences = set()
    for length, rows in places.items():
        stops = np.append(rows[1:, 0], histogram[length])
        for (before, first, _), stop in zip(rows.tolist(), stops.tolist()):
            sequences.update(range(first, first + stop - before))
    assert len(sequences) <= 1.01 * max(lengths.sum() / 2048, (lengths > 1024).sum())


def test_url_parts_and_rules(spark):
    cases = {
        "https://Www.Example.ORG/es/1?x=/y": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#a": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/2": ("myexample.org", "/es/2", "org/", "allow"),
        "http://a.com/de/2": ("a.com", "/de/2", "com/de/", "block"),
        "http://a.org?q=1": ("a.org", "", None, "allow"),
        "x/y": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://b\nc/d\ne": ("b\nc", "/d\ne", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_judged_pages(spark):
    urls = [f"http://a.com/de/{i}" for i in range(40)] + [f"http://a.com/fr/{i}" for i in range(40)]
    urls += [f"http://b.com/de/{i}" for i in range(60)] + [f"http://b.com/xx/{i}" for i in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert {found[i].template for i in range(40)} == {"/de/*"}
    assert {found[i].verdict for i in range(140, 149)} == {"block"}


def test_sections_of_large_hosts_are_judged_on_their_own(spark):
    sections = {"a.com": {"en": 870, "fr": 100, "de": 15, "it": 15}, "b.com": {"en": 900, "de": 100}}
    urls = [f"http://{host}/{name}/{i}/x/" for host, parts in sections.items() for name, n in parts.items() for i in range(n)]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {(r.path.split("/")[1], r.template, r.verdict) for r in found} == {(s, f"/{s}/*/x/", "block" if s == "de" else "allow") for s in ("en", "fr", "de", "it")}


def test_token_files(spark, docs, rows, tmp_path, empty):
    folder = str(tmp_path / "tokens")
    token_shards.write_token_shards(docs, folder, shard_ids=2000)
    found, start = by_id(token_shards.read_token_shards(spark, folder)), 0
    for i, text in sorted(rows):
        ids = token_ids(text) + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    assert token_shards.token_file_contents(empty).count() == 0


def test_token_files_with_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (1, "a"), (1, "b c d"), (0, None)], "doc_id long, text string")
    found = sorted(((r.doc_id is not None, r.doc_id or 0, r.n_tokens) for r in token_shards.token_file_contents(docs).collect()))
    assert found == [(False, 0, 2), (False, 0, 3), (True, 0, 1), (True, 1, 2), (True, 1, 4)]


def test_key_index_finds_keys_and_rejects_others():
    keys = np.unique(np.random.default_rng(2).integers(-(10**15), 10**15, 5000))
    shard = token_shards.Shard(token_shards.pack_shard(keys, np.ones(len(keys), bool), [np.array([i]) for i in range(len(keys))], "<u4"))
    assert (shard.find(keys) == np.arange(len(keys))).all()
    assert sorted(token_shards.hash_values(shard.arrays, keys)) == list(range(len(keys)))
    assert (shard.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()


def earlier_strings_removed(rows, length: int = 50) -> dict:
    first, raw = {}, {i: (text or "").encode() for i, text in rows}
    for i, text in sorted(raw.items()):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k : k + length], i)
    out = {}
    for i, text in raw.items():
        cut = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < i:
                cut[k : k + length] = [True] * length
        spans = sum(c and not (k and cut[k - 1]) for k, c in enumerate(cut))
        out[i] = len(text), sum(cut), spans, hashlib.sha256(bytes(b for b, c in zip(text, cut) if not c)).hexdigest()
    return out


def test_repeated_passages(docs, rows, empty, monkeypatch):
    wanted = earlier_strings_removed(rows)
    assert {i: tuple(r)[1:] for i, r in by_id(suffix_dedup.passage_report(docs)).items()} == wanted
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 5000)
    assert {i: tuple(r)[1:] for i, r in by_id(suffix_dedup.passage_report(docs)).items()} == wanted
    assert suffix_dedup.passage_report(empty).count() == 0


def test_text_around_a_widely_shared_passage_is_split(spark):
    """Made-up documents with one passage: the text around it differs in each of them."""
    pick = random.Random(6)
    noise = lambda: "".join(pick.choices("abcdefgh ", k=60))
    rows = [(i, noise() + PASSAGE + noise()) for i in range(6000)]
    own = suffix_dedup.Slice("".join(t for _, t in rows).encode(), np.cumsum([len(t) for _, t in rows]).tobytes(), np.arange(len(rows)).tobytes())
    keys, here, sizes, number = own.distinct_keys()
    sent = {"slice": [0], "bucket": [0], "keys": [keys.tobytes()], "here": [here.tobytes()], "sizes": [sizes.tobytes()]}
    answers = suffix_dedup.shared_keys(pa.table(sent)).to_pylist()
    shared, large = suffix_dedup.unpacked(answers, {0: 2 * len(keys)}).reshape(-1, 2).T
    text_of_key = Counter()
    for key, text in own.regions(shared, large, number)[0]:
        text_of_key[key] += len(text)
    assert max(text_of_key.values()) <= suffix_dedup.SORTED_AT_ONCE < max(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {i: tuple(r)[1:] for i, r in by_id(suffix_dedup.passage_report(docs)).items()} == earlier_strings_removed(rows)


def test_repeats_leave_other_columns_and_whole_characters(spark, docs, rows):
    cut = by_id(suffix_dedup.remove_repeats(docs))
    assert all((r.lang, r.fingerprint, r.n_bytes) == ("en", "clash", 5) for r in cut.values())
    pair = spark.createDataFrame([(1, "é" + "a" * 60), (2, "ũ" + "a" * 60), (None, None)], "doc_id long, text string")
    assert sorted((r.text for r in suffix_dedup.remove_repeats(pair).collect()), key=len) == ["", "", "é" + "a" * 60]


@pytest.mark.parametrize("size, letters, length", [(9, 2, 8), (400, 2, 10), (3000, 3, 12), (2000, 1, 50)])
def test_suffix_order(size, letters, length):
    text = np.random.default_rng(size).integers(97, 97 + letters, size).astype(np.uint8)
    starts = np.arange(size - length + 1)
    group = suffix_order.equal_prefixes(text, starts, length)
    strings = [text[i : i + length].tobytes() for i in starts]
    assert len(set(zip(group.tolist(), strings))) == len(set(strings)) == len(set(group.tolist()))
    rank = suffix_order.suffix_ranks(text, length)[starts]
    assert sorted(strings) == [strings[i] for i in np.argsort(rank, kind="stable")]


def test_byte_bpe(docs, rows, empty):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.encode_and_decode(docs))
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        raw = np.array(ids, "<u4").tobytes()
        assert tuple(found[i])[1:] == (len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert byte_bpe.encode_and_decode(empty).count() == 0


def test_repetition(docs, rows, empty):
    found = by_id(repetition.repetition_rules(docs))
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen, inside = Counter(windows), set()
        for k, window in enumerate(windows):
            if seen[window] > 1:
                inside.update(range(k, k + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert not (failed and found[i].kept)
    assert repetition.repetition_rules(empty).count() == 0


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows, empty):
    prints = {i: plain_fingerprint(text) for i, text in rows}
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", least[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def groups(links: set[tuple], count: int) -> list[int]:
    """The smallest number that links reach, for each number."""
    least = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_fingerprint_links_connect_all_that_are_close(spark):
    pick = random.Random(9)
    flipped = lambda b, n: b ^ sum(1 << k for k in pick.sample(range(64), n))
    values = {flipped(b, pick.randint(0, 6)) for b in [pick.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1] for _ in range(12)}
    # A chain, and a group of near copies in which nearly all pairs are close.
    chain = [pick.getrandbits(64)]
    for _ in range(40):
        chain.append(flipped(chain[-1], 3))
    hot = pick.getrandbits(64)
    values |= {*chain, *(flipped(hot, pick.randint(0, 2)) for _ in range(600))}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pick.shuffle(signed)
    nodes = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long").repartition(5)
    apart = np.bitwise_count(np.array(signed)[:, None].view(np.uint64) ^ np.array(signed).view(np.uint64))
    for most in (0, 3, 5):
        close = {(int(i), int(j)) for i, j in zip(*np.nonzero(apart <= most)) if i != j}
        found = {tuple(r) for r in simhash.fingerprint_links(nodes, most).collect()}
        assert found <= close and groups(found, len(signed)) == groups(close, len(signed))
        assert len(found) < 20 * len(signed)


def test_licences(spark, docs, empty):
    mit = next(text for name, _, text in licences.TEMPLATES if name == "MIT" and len(text) > 100)
    texts = ["words before\nReleased under the MIT license\nwords after", "x\n\n" + mit.replace("Software", "SOFTWARE") + "\nreleased", "the license of the work", None, ""]
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.first_line) for r in found} == {(0, "MIT", 1), (1, "MIT", 2)}
    assert licences.licence_notices(empty).count() == 0


def test_licences_in_very_long_texts():
    found = licences.LicenceScanner().scan("All rights reserved. " * 50_000 + "\n" + "the license of the\n" * 50_000)
    assert [(name, first, last) for name, _, _, first, last in found] == [("all-rights-reserved", 0, 0)] * 50_000


def test_licences_among_other_words():
    scan = lambda text: [(name, first, last) for name, _, _, first, last in licences.LicenceScanner().scan(text)]
    assert scan("(c) 2024 Jane Doe. Licensed under CC BY 4.0.") == [("CC-BY-4.0", 0, 0)]
    assert scan("One\n\nA long paragraph about mills and rivers, released under\nthe MIT License. More words follow it here.") == [("MIT", 2, 3)]
    assert scan("Text. Licensed under CC BY-SA 4.0. All rights reserved. More") == [("CC-BY-SA-4.0", 0, 0), ("all-rights-reserved", 0, 0)]
    assert scan("The photo is licensed under CC BY-SA 3.0 and the map under CC BY-NC-ND 4.0 by their makers") == []
    for name, _, text in licences.TEMPLATES:
        assert [found[0] for found in scan("Some words before it. " + text + " And some after it.")] == [name]


def test_size_bounds_prune_no_match():
    scanner, pick = licences.LicenceScanner(), random.Random(4)
    for _, _, text in licences.TEMPLATES:
        for _ in range(20):
            words = [w for w in licences.words_of(text) if pick.random() > 0.05] * pick.choice([1, 1, 2])
            own = Counter(zip(words, words[1:]))
            plain = max(2 * (own & bigrams).total() / (own.total() + bigrams.total()) for *_, bigrams in scanner.templates)
            if plain >= scanner.least:
                assert max(scanner.likeness(t, (own & bigrams).total(), own.total())[0] for t, (*_, bigrams) in enumerate(scanner.templates)) == plain


def test_quality_scores_on_held_out_rows(spark):
    """Invented prose against rows of bars, symbols and echoes."""
    pick = random.Random(11)
    words = lambda n: [pick.choice(["lorem", "ipsum", "dolor", "amet", "sit", "velit", "esse"]) + pick.choice(["", "a", "um", "es"]) for _ in range(n)]
    good = lambda: " ".join(words(pick.randint(20, 200))) + "."
    bad = lambda: pick.choice([" | ", "$$$ ", "!! "]).join(words(pick.randint(20, 200)))
    rows = [(i, good() if i % 3 else bad(), "x", i % 3 > 0) for i in range(900)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, "x"), (901, "", "x"), (None, "a", "x")], "doc_id long, text string, stat_words string")
    labels = spark.createDataFrame([(r[0], int(r[3])) for r in rows] + [(900, None)], "doc_id long, quality int")
    found = quality_classifier.score_quality(docs, labels).collect()
    assert len(found) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 900 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert all(r.held_out for r in held) and len(held) == sum(r.held_out for r in found if r.doc_id not in (900, 901))
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.95
    kept = quality_classifier.keep_good_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in found)
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}
