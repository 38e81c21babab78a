"""Archives, source divergence and manifests against plain versions."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revcycle.llm.divergence import audit_sources
from revcycle.llm.merkle import build_manifest, digest, fold, siblings
from revcycle.llm.warc import read_archives, write_archives

LOWER = {c: c + 32 for c in range(65, 91)}


# --- archives ---------------------------------------------------------------

def pages_by_hand(rows, least=0):
    """What the archives of (id, address, payload) rows hold."""
    last = {}
    for page, _, payload in rows:
        if page is not None and len((payload or "").encode()) >= least:
            last[payload or ""] = max(page, last.get(payload or "", page))
    found = []
    for page, _, payload in rows:
        raw = (payload or "").encode()
        target = last.get(payload or "", page)
        is_revisit = target != page
        found.append((page, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                      "revisit" if is_revisit else "response", target if is_revisit else None,
                      None if is_revisit else raw))
    return Counter(found)


@pytest.mark.parametrize("least,archive_bytes", [(0, 1 << 30), (10, 500)])
def test_archives_hold_every_page(spark, tmp_path, odd_texts, least, archive_bytes):
    rows = [(k, f"https://site.example/{k} é\r\nX: y", text) for k, text in enumerate(odd_texts)]
    rows += [(90, None, "<p>short</p>"), (91, "", "<p>short</p>"), (None, "x", "<p>short</p>"), (92, "x", "b"), (93, "x", "b"),
             (94, "x", "WARC/1.1\r\n\r\n"), *[(200 + k, "x", "<html>same page</html>") for k in range(50)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("mine"))
    archives = write_archives(pages.repartition(3), str(tmp_path / "store"), min_revisit_bytes=least, archive_bytes=archive_bytes)
    listed = archives.collect()
    assert sum(a.records for a in listed) == len(rows)
    assert len(listed) > 3 if archive_bytes < 1000 else len(listed) == 3
    got = read_archives(archives, with_payload=True)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    assert Counter((*r[:5], None if r[5] is None else bytes(r[5])) for r in got.select(*columns).collect()) == pages_by_hand(rows, least)


def test_no_pages_make_no_archive(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert archives.count() == 0 and read_archives(archives).count() == 0


# --- divergence of sources ----------------------------------------------------

def divergence_by_hand(rows, min_docs, top):
    word = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    used, within, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = word.findall((text or "").translate(LOWER))
        sources[lang].add(source)
        used[lang, source].update(found)
        within[lang].update(set(found))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in within[lang].items() if n >= min_docs]
        share = {}
        for name in [None, *names]:
            count = {t: sum(used[lang, s][t] for s in (names if name is None else [name])) for t in kept}
            share[name] = {t: 1 + 10**9 * (n + 2) // (sum(count.values()) + 2 * len(kept)) for t, n in count.items()}
        for name in names:
            parts = {"pair": [(-sum(apart(share[name][t], share[o][t]) for t in kept), o.encode()) for o in names - {name}],
                     "term": [(-apart(share[name][t], share[None][t]), t.encode()) for t in kept
                              if used[lang, name][t] and share[name][t] > share[None][t]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items)[:top if part == "term" else None], 1):
                    out.add((lang, name, part, item.decode(), -value, rank))
    return out


@pytest.mark.parametrize("digest_bits", [64, 6])  # with six bits, most terms share their digest with others
def test_divergence_of_sources(spark, odd_texts, digest_bits):
    rows = [("en", f"s{k % 4}", text) for k, text in enumerate(odd_texts * 2)]
    rows += [(lang, source, f"Ähre ähre {word} don't {word}{k % 5}") for k in range(12) for lang, source, word in
             [("de", "a", "Korn"), ("de", None, "Feld"), (None, "a", "korn"), ("de", "é", "KORN")]]
    rows += [("xx", "a", "rare words"), ("xx", "b", None), ("yy", "only", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("n", F.lit("mine"))
    got = audit_sources(docs.repartition(3), min_docs=3, top=5, digest_bits=digest_bits).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == divergence_by_hand(rows, 3, 5)


def test_no_documents_have_no_sources(make_docs):
    assert audit_sources(make_docs([]).limit(0)).count() == 0


# --- manifests ------------------------------------------------------------------

def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The top of a tree, and per leaf the digests before and after it at each level."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                step = ("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1]))
                for leaf in below[k]:
                    paths[leaf].append(step)
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_manifest_and_proofs(spark, fanout):
    rows = [(k, lang, f"text {k}", "mine") for lang, n in (("en", 75), ("de", 9), (None, 8), ("é", 1)) for k in range(n)]
    rows += [(None, "en", None, "mine"), (3, "en", "again", "mine"), (3, "en", "again", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf string")
    found = build_manifest(docs.repartition(5), ["doc_id", "text"], fanout=fanout, carry={"text": F.col("text")})
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("path"))).withColumn(
        "changed", fold(digest("doc_id", F.upper("text")), F.col("path"))).withColumn("proof", siblings(F.col("path")))
    got = Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path)), r.proof) for r in found.collect())

    groups = defaultdict(list)
    for k, lang, text, _ in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, text)))
        groups[lang].append((k is not None, k, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for _, _, leaf in sorted(groups[g])], fanout) for g in order]
    root, upper = climb([top for top, _ in trees], fanout)
    expected = Counter()
    for g, (top, paths), up in zip(order, trees, upper):
        for (_, k, leaf), path in zip(sorted(groups[g]), paths):
            expected[k, leaf, top, root, tuple(path + up), "".join(a + b for a, b in path + up)] += 1
    assert got == expected
    assert all(r.folded == root and (r.changed != root or r.text is None) for r in found.collect())


def test_manifest_of_one_document_and_of_none(make_docs):
    row = build_manifest(make_docs([(7, "alone")]), ["doc_id", "text"]).first()
    assert row.leaf == row.subroot == row.root == sha("1:7", "5:alone") and row.path == []
    assert build_manifest(make_docs([]).limit(0), ["doc_id"]).count() == 0
