"""Each text operator against a plain version that looks at one text after the other."""

from __future__ import annotations

import os
import re
import tracemalloc
import weakref
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revcycle.llm import jaccard, token_codec, words
from revcycle.llm.decontaminate import find_passages
from revcycle.llm.jaccard import group_similar
from revcycle.llm.line_dedup import drop_shared_lines
from revcycle.llm.secret_scan import RULES, Ledger, Rule
from revcycle.llm.shards import assign_shards
from revcycle.llm.token_codec import encode_texts
from revcycle.llm.token_count import count_tokens

LOWER = {c: c + 32 for c in range(65, 91)}


def groups_by_brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        grams = [tuple(found[k:k + words]) for k in range(len(found) - words + 1)]
        sets[i] = set(grams) or ({tuple(found)} if found else set())
    group, links = {i: i for i in sets}, Counter()
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                links.update((i, j))
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i], links[i]) for i in sets}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(make_docs, odd_texts, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)  # the large group takes several blocks
    rng = np.random.default_rng(words)
    base = [f"t{k}" for k in rng.integers(0, 5000, 120)]
    texts = list(odd_texts)
    for _ in range(60):  # copies with zero to five words changed, so that many pairs are near the limit
        copy = list(base)
        for k in rng.integers(0, 120, rng.integers(0, 6)):
            copy[k] = f"n{rng.integers(0, 9)}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = {tuple(r) for r in group_similar(make_docs(rows), words, percent, count_links=True).collect()}
    assert found == groups_by_brute_force(rows, words, percent)
    without = {tuple(r) for r in group_similar(make_docs(rows), words, percent).collect()}
    assert without == {r[:3] for r in found}


def test_similar_groups_of_common_sentences(make_docs):
    """Texts of many sizes from few sentences: n-grams are common, and most pairs share some of them."""
    rng = np.random.default_rng(4)
    sentences = [" ".join(f"s{k}w{w}" for w in range(8)) for k in range(12)]
    rows = [(i, " ".join(sentences[k] for k in rng.permutation(12)[:rng.integers(1, 13)])) for i in range(150)]
    rows += [(200 + i, " ".join(sentences[:k])) for i, k in enumerate(range(1, 13))]
    found = {tuple(r) for r in group_similar(make_docs(rows), 3, 80, count_links=True).collect()}
    assert found == groups_by_brute_force(rows, 3, 80)


def test_similar_groups_with_odd_ids(make_docs):
    """Repeated ids and missing ones: links are those to rows with an id."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (1, "another text altogether"), (2, text + " end"), (None, text), (None, "no one else"), (3, None)]
    found = Counter((r.doc_id, r.component_id, r.n_links) for r in group_similar(make_docs(rows), 3, 90, count_links=True).collect())
    assert found == Counter([(1, 1, 2), (1, 1, 2), (1, 1, 0), (2, 1, 2), (None, 1, None), (None, None, None), (3, 3, 0)])


def test_similar_groups_of_long_texts(make_docs):
    """Long sets have longer outlines; similar ones may have outlines of two lengths."""
    base = [f"t{k}" for k in range(4200)]
    texts = [base, base[:4000], base[:3700], base[1000:], base[:2000] + ["new"] + base[2000:], base[:2100], base[:2040]]
    rows = list(enumerate(map(" ".join, texts)))
    found = {tuple(r) for r in group_similar(make_docs(rows), 3, 90, count_links=True).collect()}
    assert found == groups_by_brute_force(rows, 3, 90)
    assert len({group for _, _, group, _ in found}) == 3


def test_shared_lines(make_docs):
    line, long = "Terms of use apply to this page", "L" * 5000
    rows = [(1, f"{line}\nfirst\nkeep me"), (2, f"  {line.upper()}\t\n{line}"), (3, f"x\n{line}\nx"), (4, None), (5, ""),
            (6, f"short\n{long}"), (7, f"short\n{long}"), (8, f"short\n{long}\n"), (8, f"short\n{long}\n")]
    got = sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(make_docs(rows)).collect())
    last = (8, f"short\n{long}\n", 3, 0)
    assert got == [(1, "first\nkeep me", 3, 1), (2, "", 2, 2), (3, f"x\n{line}\nx", 3, 0), (4, "", 1, 0), (5, "", 1, 0),
                   (6, "short", 2, 1), (7, "short", 2, 1), last, last]


def shared_lines_by_hand(rows, min_chars=20, min_documents=3):
    strip = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(list)
    for i, text in rows:
        for key in {strip(line) for line in (text or "").split("\n")}:
            holders[key].append(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_documents}
    found = set()
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if shared.get(strip(line), i) == i]
        found.add((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return found


def test_shared_lines_equal_brute_force(make_docs, odd_texts):
    """Texts of many lines, some in a few documents and some in all, and one of thousands."""
    rng = np.random.default_rng(3)
    lines = [f"{'  ' * (k % 3)}A line that is number {k} of them{chr(9) * (k % 2)}" for k in range(60)] + ["", "short", "é" * 20, "É" * 20]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 40))) for _ in range(40)]
    rows = list(enumerate([*odd_texts, *texts, "\n".join(lines * 200)]))
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(make_docs(rows)).collect()}
    assert got == shared_lines_by_hand(rows)


def test_benchmark_passages(make_docs, spark, odd_texts):
    items = [("a", " ".join(odd_texts[8].split()[100:140])), ("b", "One, two!"), (None, "three"), ("c", ""), ("d", None),
             ("e", " ".join(odd_texts[8].split()[120:160]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, text in items:
        words = word.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(name)
    rows, expected = list(enumerate(odd_texts)), set()
    for i, text in rows:
        words, hit, names = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    names |= found
        expected.add((i, len(words), tuple(sorted(hit)), tuple(sorted(names - {None})),
                      len(hit) > 0 and 20 * len(hit) >= len(words)))
    for block in (1_000_000, 10):  # the whole benchmark at once, and item by item
        got = find_passages(make_docs(rows), benchmark, block_windows=block).collect()
        assert {(r.doc_id, r.n_words, tuple(r.hit_words), tuple(r["items"]), r.contaminated) for r in got} == expected


def test_tokens_equal_the_library(make_docs, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    rows = list(enumerate(odd_texts))
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = {r.doc_id: r for r in count_tokens(make_docs(rows), path, limit=100).collect()}
    for i, text in rows:
        size = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (counted[i].n_tokens, counted[i].over_limit) == (size, size > 100)
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = {r.doc_id: r for r in encode_texts(make_docs(rows), path).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoded[i].token_ids, "<u4").tolist() == ids
        assert encoded[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_secrets_and_incremental_scans(make_docs, spark):
    # Credentials made up for the test.
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [(1, f"é password = 'hunter2hunter2' and {key}"), (2, None), (3, digest + "\n" + "TOKEN:short"), (3, digest),
            (4, f"secret=token:abcdefghij api_key:{digest}"), (5, f"é password = 'hunter2hunter2' and {key}")]
    ledger = Ledger.fresh(spark)
    docs = make_docs(rows)
    assert ledger.unseen(docs).count() == 5  # copies are one blob; null is the empty one
    ledger.update(docs)
    assert ledger.unseen(docs).count() == 0
    got = Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans)) for r in ledger.findings(docs).collect())
    first = (("assign", 2, 28), ("access", 34, 54))
    assert got == Counter([(1, first), (2, ()), (3, (("hex", 0, 32),)), (3, (("hex", 0, 32),)),
                           (4, (("assign", 24, 64), ("hex", 32, 64))), (5, first)])
    changed = Ledger(spark, ledger.path, (*RULES[:2], Rule("hex", r"[0-9a-f]{40,}", 0, 40)))
    assert {tuple(r.todo) for r in changed.unseen(docs).collect()} == {(changed.rules[2].version,)}


def test_shards_are_even_and_gapless(make_docs):
    rng = np.random.default_rng(1)
    rows = [(i, "same text" if i % 3 == 0 else "x" * int(rng.integers(0, 400))) for i in range(3000)] + [(None, None), (7, "")]
    got = assign_shards(make_docs(rows), shards=8).collect()
    assert len(got) == len(rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 401
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8


def test_empty_tables(make_docs, spark):
    none = make_docs([]).limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    folder = os.environ["TOKENIZER_DIR"]
    ledger = Ledger.fresh(spark)
    ledger.update(none)
    for result in (group_similar(none), group_similar(none, count_links=True), drop_shared_lines(none), find_passages(none, benchmark), assign_shards(none),
                   count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")), ledger.findings(none),
                   encode_texts(none, os.path.join(folder, "word_bpe_49k.json"))):
        assert result.count() == 0


def test_workers_let_go_of_what_finished_work_held():
    class Cache:
        pass

    first = words.held_by_worker("first", Cache)
    assert words.held_by_worker("first", Cache) is first
    gone = weakref.ref(first)
    del first
    words.held_by_worker("second", Cache)
    assert gone() is None


def test_token_codec_stays_small_however_many_words_it_meets():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tracemalloc.start()
    try:
        codec = token_codec.TokenCodec(content)
        for i in range(0, 450_000, 1000):
            codec.encode(" ".join(map(str, range(i, i + 1000))))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 50 << 20


def test_latin_words_are_encoded_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = token_codec.TokenCodec(file.read())
    library = Tokenizer.from_file(path)
    for letter in map(chr, range(0x21, 0x252)):
        text = f"{letter} a{letter}b {letter}{letter}1 \u00c9{letter}'s '{letter} !{letter}\u00e9 {letter}\u0301"
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_words_merge_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = token_codec.TokenCodec(file.read())
    library = Tokenizer.from_file(path)
    for size in (31, 32, 33, 34, 65, 1025, 1100):
        text = ("etaoinshrdlu" * size)[::7][:size]
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
