"""Encoding, languages, scoring, near duplicates and archive records against plain versions."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clinspark.llm import language, pseudo_likelihood, simhash, trie_bpe, warc_derivatives

# Invented texts: blank ones, special tokens, long runs, several scripts.
ODD = [None, "", "  \n\t ", "a", "It's the end.\r\n\r\nWe'll see  <|endoftext|> <|endoftext|>", "é" * 300, "中文 ١٢٣ ａｂ \x85  x", "ab" * 5000, "ab" * 5000]


def test_encoding_equals_the_public_library(table, sentence):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(3)
    mixed = ["".join(pick.choice(["'s", " ", "\n", "é", "The", "1", "!!", "\t", "<|", "tion", "x"]) for _ in range(80)) for _ in range(200)]
    texts = ODD + mixed + [sentence(i) for i in range(20)]
    rows = trie_bpe.encode_and_decode(table(texts), trie_bpe.load_vocabulary()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text and row["n_tokens"] == len(row["ids"]) // 4


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_a_comparison_of_all_pairs(table, sentence):
    texts = list(ODD)
    for seed in range(12):
        words = sentence(seed, 150).split()
        for change in range(15):
            texts.append(" ".join([*words[:change * 7], "changed", *words[change * 7 + 1:]]))
    rows = simhash.near_duplicates(table(texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_components(prints)
    assert {r["id"]: r["fingerprint"] % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r["id"]: r["component"] for r in rows} == dict(enumerate(groups))
    kept = simhash.keep_one_per_group(table(texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups))


@pytest.mark.parametrize("group_rows", [7, 4096])
def test_links_join_all_near_fingerprints_also_when_groups_are_split(spark, group_rows):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(40)] + [0]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centres for _ in range(30)})
    nodes = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)], "node bigint, fingerprint bigint")
    links = simhash.near_links(nodes, 4, group_rows=group_rows)
    found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == plain_components(prints)
    assert all((prints[r["node"]] ^ prints[r["other"]]).bit_count() <= 64 for r in links.collect())


def test_languages_are_told_apart_on_unseen_texts(table):
    # Invented words with endings typical of each language.
    endings = {"aa": ["ung", "heit", "ß"], "bb": ["tion", "eau", "é"], "cc": ["ción", "ñ", "os"]}
    pick = random.Random(2)
    langs = [lang for lang in endings for _ in range(60)]
    texts = [" ".join(pick.choice("bdfgklmn") + pick.choice("aeiou") + pick.choice(endings[lang]) for _ in range(30)) for lang in langs]
    docs = table(texts + ODD[:3] + ["123 !!"], langs + [None] * 4)
    model = language.fit(docs.where(~language.is_held_out(F.col("doc_id"))))
    rows = language.identify(docs, model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in rows if r["lang"]) and all(0 <= r["score"] <= 1 for r in rows)
    assert [r["lang_pred"] for r in rows if not r["lang"]] == ["und"] * 4
    assert language.identify(docs, language.fit(docs.where("false"))).where("lang_pred != 'und'").isEmpty()


def test_a_language_with_little_text_takes_over_no_others(table):
    # Invented words; "rare" has one short document, "none" one without a letter, "few" many copies of one text.
    pick = random.Random(5)
    words = {lang: ["".join(pick.choice(letters) for _ in range(pick.randint(2, 7))) for _ in range(3000)]
             for lang, letters in {"aa": "abcdefgh", "bb": "efghijkl", "rare": "ghmnopqr", "few": "stuvwx"}.items()}
    text = lambda lang, size: " ".join(pick.choice(words[lang]) for _ in range(size))
    known = [(text(lang, 60), lang) for lang in ("aa", "bb") for _ in range(60)] + [(text("rare", 20), "rare"), ("123 !!", "none")] + [(text("few", 60), "few")] * 400
    unseen = [(text(lang, 40), lang) for lang in ("aa", "bb", "rare", "few") for _ in range(25)]
    # So few documents a language are read that the copies' text would be left out if copies counted.
    model = language.fit(table(*map(list, zip(*known))), docs_per_language=60)
    assert model.languages == ["aa", "bb", "few", "rare"]
    rows = language.identify(table(*map(list, zip(*unseen))), model).collect()
    assert [r["lang_pred"] for r in rows] == [lang for _, lang in unseen]


def test_fitting_words_score_higher_than_shuffled_ones(table):
    pick = random.Random(1)
    # Each invented word is always followed by the same one.
    ring = ["w" + chr(97 + i) for i in range(20)]
    ordered = [" ".join(ring[(start + i) % 20] for i in range(400)) for start in range(150)]
    shuffled = [" ".join(pick.sample(text.split(), 400)) for text in ordered[:20]]
    model = pseudo_likelihood.train(table(ordered))
    rows = {r["id"]: r for r in pseudo_likelihood.score(table(ordered[:20] + shuffled + ODD), model).collect()}
    assert min(rows[i]["per_word"] for i in range(20)) > max(rows[i]["per_word"] for i in range(20, 40))
    assert rows[40]["n_words"] == 0 and rows[40]["log_likelihood"] == 0 and rows[40]["per_word"] is None
    assert rows[47]["log_likelihood"] == pytest.approx(rows[48]["log_likelihood"], rel=1e-5)


def test_rare_words_score_by_their_own_count(table):
    # Invented words: over a thousand frequent ones, a rarer one, and one never seen that ends like it.
    common = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(pseudo_likelihood.FREQUENT)]
    model = pseudo_likelihood.train(table([" ".join(common)] * 6 + ["blorfing"] * 4))
    seen, unseen = (r["log_likelihood"] for r in pseudo_likelihood.score(table(["aaa baa blorfing caa", "aaa baa zimeting caa"]), model).orderBy("id").collect())
    assert seen - unseen == pytest.approx(math.log(4), abs=1e-4)


def test_archive_records_keep_their_source(spark, importable_by_workers, tmp_path):
    # A made-up crawl: one page, one record without a type, one request, one empty block.
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2112-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC"
    page = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<html><title>A &amp; B</title><script>x='</p>'</script>"
            "<!-- no --><p>Caf\xe9 <b>au</b>\n lait</p><a href='/l?a=1&amp;b=2' title=\">\">link</a>").encode("latin-1")
    rows = [(head.format("response", 1), page), ("WARC/1.1", page), (head.format("request", 2), b"GET /"), (head.format("response", 3), None), (None, page)]
    made = warc_derivatives.derivatives(spark.createDataFrame(rows, "headers string, block binary"))
    found = {(r["refers_to"], r["warc_type"]): r for r in made.collect()}
    assert sorted(found) == [(f"<urn:x:{i}>", kind) for i in (1, 3) for kind in ("conversion", "metadata")]
    text, about = found["<urn:x:1>", "conversion"], found["<urn:x:1>", "metadata"]
    assert text["block"] == "A & B\nCafé au lait\nlink" and found["<urn:x:3>", "conversion"]["block"] == ""
    import json
    described = json.loads(about["block"])
    assert described["links"] == ["/l?a=1&b=2"] and described["title"] == "A & B" and described["payload_digest"] == "sha1:ABC"
    assert described["source"]["WARC-Record-ID"] == "<urn:x:1>" and described["conversion"] == text["record_id"]
    warc_derivatives.write_archive(made, str(tmp_path / "out"))
    import gzip
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "out").glob("*.gz")))
    assert stored.count(b"WARC/1.1\r\n") == 4 and text["block"].encode() + b"\r\n\r\n" in stored


@pytest.mark.parametrize("encoding", ["gzip", "deflate", ""])
def test_archived_bodies_are_unpacked(encoding):
    # A made-up response as real archives hold them: lower-case and repeated headers, chunks, compression.
    import json
    import zlib
    packer = zlib.compressobj(wbits={"gzip": 31, "deflate": -15, "": 15}[encoding])
    page = "<p>Caf\u00e9 au lait</p>".encode()
    body = packer.compress(page) + packer.flush() if encoding else page
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (body[:7], body[7:])) + b"0\r\n\r\n"
    head = f"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\nset-cookie: a=1\r\nSet-Cookie: b=2\r\ntransfer-encoding: chunked\r\ncontent-encoding: {encoding}\r\n\r\n"
    about, text = warc_derivatives.derive("WARC/1.0\r\nwarc-type:\r\n response\r\nwarc-record-id: <urn:x:1>", head.encode() + chunks)
    assert text["block"] == "Café au lait" and text["refers_to"] == "<urn:x:1>"
    assert json.loads(about["block"])["http"]["headers"]["set-cookie"] == ["a=1", "b=2"]


def test_empty_tables_give_empty_results(table):
    none = table([])
    assert trie_bpe.encode_and_decode(none, trie_bpe.load_vocabulary()).isEmpty()
    assert simhash.near_duplicates(none).isEmpty() and simhash.keep_one_per_group(none).isEmpty()
    assert language.identify(none, language.fit(none)).isEmpty()
    assert pseudo_likelihood.score(none, pseudo_likelihood.train(none)).isEmpty()
