"""Find licence notices by their rarest words, aligned with notice templates.

Templates are indexed by word and place. In every file, licence words that weigh more
than one right beside them are looked up there; a template answers to the rarest word
of its key phrase. The licence words around such a place are then aligned with the
template. A notice counts once its key phrase stands there word for word; the share of
the template's word weight that agrees is its score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from clinspark.llm.common import materialise

# Letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A label, the words of a typical notice, and the key phrase of two words or more that it can't do without."""

    label: str
    text: str
    key: str
    base: bool = False

    def lead(self) -> int:
        """How many words stand before the key phrase."""
        words, key = self.text.split(), self.key.split()
        return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


# Short notices, as they stand at the end of pages and in file headers.
SHORT_NOTICES = (
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license", True),
    Notice("apache", "licensed under the apache license version 2 0", "apache license", True),
    Notice("cc-by", "licensed under cc by 4 0", "cc by", True),
    Notice("mit", "released under the mit license", "mit license", True),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial 4 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike 4 0"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("epl", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
)

# Sentences of the licences themselves, which often stand in files without the licence's name.
LICENCE_TEXTS = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
           "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
           "granted free of charge to any person or organization obtaining a copy"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "distribute this software for any purpose with or without fee is hereby granted"),
    Notice("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
           "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
           "authors be held liable for any damages arising from the use of this software"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc0", "waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
)

# Labels of SPDX identifiers, which follow the tag SPDX-License-Identifier.
SPDX_LABELS = {
    "Apache-2.0": "apache", "AGPL-3.0": "agpl", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "BSL-1.0": "boost", "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-SA-4.0": "cc-by-sa", "CC0-1.0": "cc0", "EPL-2.0": "epl", "GPL-2.0": "gpl", "GPL-3.0": "gpl", "ISC": "isc",
    "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "MIT": "mit", "MPL-2.0": "mpl", "Unlicense": "unlicense", "Zlib": "zlib",
}


def spdx_notice(identifier: str, label: str) -> Notice:
    """The tag line that names a licence by its SPDX identifier."""
    words = " ".join(re.findall("[a-z0-9]+", f"spdx license identifier {identifier}".lower()))
    return Notice(label, words, words)


NOTICES = (*SHORT_NOTICES, *LICENCE_TEXTS, *(spdx_notice(*entry) for entry in SPDX_LABELS.items()))

#: Licence words of a file that are looked at together, so that memory doesn't follow its length.
BLOCK = 1000


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every row of ``docs``.

    Returns ``id``, ``n_words``, ``n_base`` (places of the base notices' key phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, NULL without any),
    ``base_labels``, ``labels`` (distinct, sorted, joined by commas) and ``score``, that of
    the best notice or 0. A NULL text is empty. Repeated rows give repeated results;
    other columns are not read.
    """
    vocabulary = sorted({word for n in notices for word in n.text.split()})
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    # Only ASCII letters are lower-cased: a longer encoding gives away other letters that fold to them.
    known = lambda word: F.lower(word).isin(vocabulary) & (F.octet_length(word) == F.length(word))
    places = F.array_compact(F.transform("words", lambda word, i: F.when(known(word), i)))
    indexed = materialise(
        words.select("id", F.size("words").cast("bigint").alias("n_words"), "words", places.alias("places"))
        .select("id", "n_words", F.transform("places", lambda at: F.struct(F.lower(F.get("words", at)).alias("word"), at.cast("bigint").alias("at"))).alias("found"))
        .withColumn("row", F.monotonically_increasing_id()))

    total = indexed.count()
    holding = {r["word"]: r["count"] for r in indexed.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count().collect()}
    weight = {word: math.log((total + 1) / (holding.get(word, 0) + 1)) + 1e-6 for word in vocabulary}
    order = {word: place for place, word in enumerate(sorted(vocabulary, key=lambda word: (weight[word], word)))}
    rarest = [max(n.key.split(), key=order.get) for n in notices]
    reach = max(len(n.text.split()) for n in notices)

    # Blocks overlap by the longest notice, so each place has its whole surroundings in its own block.
    block = lambda k: F.struct((k * BLOCK).alias("first"), F.greatest(F.lit(0), k * BLOCK - reach).alias("from"))
    blocks = (indexed.where(F.exists("found", lambda x: x["word"].isin(rarest)))
              .select("row", "found", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.size("found") - 1) / BLOCK).cast("int")), block)).alias("b"))
              .select("row", (F.col("b.first") - F.col("b.from")).alias("first"),
                      F.slice("found", F.col("b.from") + 1, F.col("b.first") - F.col("b.from") + BLOCK + reach).alias("found")))
    ranks = F.create_map(*[F.lit(x) for entry in order.items() for x in entry])
    rank = lambda word: F.element_at(ranks, word)
    beside = lambda x, i, step: F.coalesce((F.get("found", i + step)["at"] == x["at"] + step) & (rank(F.get("found", i + step)["word"]) <= rank(x["word"])), F.lit(False))
    looked_up = lambda x, i: (i >= F.col("first")) & (i < F.col("first") + BLOCK) & x["word"].isin(rarest) & (beside(x, i, 1) | beside(x, i, -1))
    around = lambda x, i: F.when(looked_up(x, i), F.struct(x["word"].alias("word"), x["at"].alias("at"),
                                                          F.slice("found", F.greatest(F.lit(1), i + 1 - reach), F.lit(2 * reach + 1)).alias("near")))
    places = blocks.select("row", F.explode(F.array_compact(F.transform("found", around))).alias("x")).select("row", "x.*")

    templates = docs.sparkSession.createDataFrame(
        [(word, n.label, n.base, n.lead(), len(n.key.split()), n.key.split().index(word), n.text.split(),
          [weight[w] / sum(weight[v] for v in n.text.split()) for w in n.text.split()]) for n, word in zip(notices, rarest)],
        "word string, label string, base boolean, lead int, key_words int, place int, template array<string>, shares array<double>")
    # A word's place in the template, if the notice's key phrase begins at ``start``.
    within = lambda x: (x["at"] - F.col("start") + F.col("lead")).cast("int")
    agreeing = F.transform(F.filter("near", lambda x: F.get("template", within(x)) == x["word"]), within)
    aligned = (places.join(templates, "word").withColumn("start", F.col("at") - F.col("place")).withColumn("agreeing", agreeing)
               .where(F.size(F.filter("agreeing", lambda i: i.between(F.col("lead"), F.col("lead") + F.col("key_words") - 1))) == F.col("key_words"))
               .select("row", "label", "base", "start", F.aggregate("agreeing", F.lit(0.0), lambda total, i: total + F.get("shares", i)).alias("score")))
    labels = lambda kept: F.array_join(F.sort_array(F.collect_set(kept)), ",")
    base = F.when(F.col("base"), F.col("start"))
    found = aligned.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        labels(F.when(F.col("base"), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.least(F.max("score"), F.lit(1.0)).alias("score"))
    return (indexed.select("row", "id", "n_words").join(found, "row", "left")
            .select("id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score")))
