"""Importance resampling, repeated passages and spelling variants against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from clinspark.llm import queries, repeated_spans, resampling, spelling

# Invented texts: none, blank ones, other scripts, one word repeated, one very long text.
ODD = [None, "", " \n\t", "a", "É É é ß 中文 x-y_z", "go " * 90, "go " * 90, "one two three " * 9000]
UPPER = {i: i + 32 for i in range(65, 91)}


def plain_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(texts, target, longest, buckets, percent):
    of = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (Counter(of(run) for text in part for run in plain_runs(text, longest)[1]) for part in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, text in enumerate(texts):
        words, runs = plain_runs(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(of(run)) for run in runs)
        rows.append((i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: place for place, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(table, sentence, longest):
    texts = ODD + [sentence(i, 10 + i) for i in range(150)] + [sentence(1, 60)] * 5
    target = [sentence(500, 200), None]
    rows = resampling.resample(table(texts), table(target), percent=30, longest=longest, buckets=1000).collect()
    assert sorted(map(tuple, rows)) == plain_resample(texts, target, longest, 1000, 30)


def test_texts_read_in_pieces_give_the_same_runs(sentence, monkeypatch):
    text = sentence(7, 900) + " é" * 50
    monkeypatch.setattr(resampling, "PIECE", 100)
    parts = list(resampling.word_runs(text, 3))
    assert len(parts) > 30 and Counter(run.decode() for part in parts for run in part) == Counter(plain_runs(text, 3)[1])


def test_runs_with_equal_hashes_stay_apart(monkeypatch):
    # All runs get one of three hashes.
    monkeypatch.setattr(resampling.xxhash, "xxh64_digest", lambda run: (len(run) % 3).to_bytes(8, "big"))
    runs = [str(i % 50).encode() * (1 + i % 4) for i in range(500)]
    table = resampling.RunTable(runs, 10_000)
    counts = Counter(runs)
    assert len(table.count) == len(counts)
    assert [table.count[s] for s in table.slots] == [counts[r] for r in runs]
    assert [table.bucket[s] for s in table.slots] == [zlib.crc32(r) % 10_000 for r in runs]


def plain_removal(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    starts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - window + 1) if starts[tuple(w[k:k + window])] > 1 for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_texts_cut_into_slices_give_the_same_edges(sentence, monkeypatch):
    texts = pa.array([sentence(1, 20), sentence(2, 500), sentence(3, 35), sentence(4, 300)])

    def edges():
        for words, row, place in repeated_spans._slices(texts, 35):
            at, anchors, _ = repeated_spans._anchored(words, row, 35)
            yield from zip(row[at].tolist(), place[at].tolist(), anchors.tolist(), repeated_spans._run_hashes(words, 35, 7)[at].tolist())

    whole = sorted(edges())
    monkeypatch.setattr(repeated_spans, "SLICE", 60)
    assert sorted(edges()) == whole and len(whole) == 466 + 1 + 266


def test_repeated_spans_equal_a_comparison_of_all_windows(table, sentence):
    pick = random.Random(4)
    shared = [sentence(900 + i, words) for i, words in enumerate([34, 35, 36, 50, 120, 600])]
    texts = list(ODD)
    for i in range(120):
        parts = [sentence(i, pick.randint(0, 60)), pick.choice(shared), sentence(1000 + i, pick.randint(0, 60)), pick.choice(shared)]
        cut = pick.randint(0, 30)
        texts.append("  ".join([*parts[1].split()[cut:], *parts[0].split(), *parts[3].split()[:len(parts[3].split()) - cut], *parts[2].split()]))
    texts += [texts[20]] * 3 + [sentence(3, 40) + " " + " ".join(["x y"] * 60) + " " + sentence(5, 40)]
    rows = repeated_spans.remove_repeated_spans(table(texts), window=35).collect()
    assert sorted(map(tuple, rows)) == plain_removal(texts, 35)


def plain_variants(counts, ratio):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    form, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form[word] = others[0][1] if others and -others[0][0] >= ratio * n else None
        rows[word] = (word, n, len(others), form[word], counts.get(form[word]))
    for word in rows:
        root = word
        while form[root]:
            root = form[root]
        rows[word] += (root,)
    return sorted(rows.values())


@pytest.mark.parametrize("alphabet", ["ab", "abcé"])
def test_spelling_variants_equal_a_comparison_of_all_pairs(spark, alphabet):
    pick = random.Random(8)
    counts = {"".join(pick.choice(alphabet) for _ in range(pick.randint(1, 8))): pick.choice([1, 2, 3, 30, 40, 400, 5000]) for _ in range(500)}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n bigint")
    rows = spelling.spelling_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, rows)) == plain_variants(counts, 10)


def test_words_are_counted_with_planted_misspellings(table, sentence):
    texts = ODD + [sentence(i, 60).title() + " Çava-ÀÉÎÕÜß überall" for i in range(60)]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(UPPER)
            number = zlib.crc32(f"{i}:{run}".encode())
            at = number % len(run)
            counts[run if number % 31 else run[:at] + run[at + 1:]] += 1
    rows = spelling.count_words(table(texts), drop_one_in=31).collect()
    assert {r["word"]: r["n"] for r in rows} == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def test_empty_tables_give_empty_results(table):
    none = table([])
    assert resampling.resample(none, table(["a b"])).isEmpty() and repeated_spans.remove_repeated_spans(none).isEmpty()
    assert spelling.spelling_variants(spelling.count_words(none)).isEmpty()


def test_query_digests_are_those_of_the_kept_words(spark, table, sentence, tmp_path):
    texts = [sentence(1, 80), sentence(2, 20) + "\n " + sentence(1, 80), None, "é  a"]
    table(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(map(tuple, queries.documents_without_repeats(spark, str(tmp_path)).collect()))
    assert rows == [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_removal(texts, 35)]
