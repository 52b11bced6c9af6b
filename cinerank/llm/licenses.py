"""Licence notices in text, found through a positional index of rare words.

Every licence has a template notice with a key phrase that must be there.  The
index holds the words of the key phrases that are rarest in the texts at hand
(of the highest IDF), with their position in the phrase.  A text's index words
point to where a phrase would have to start; places on which the two rarest
words agree are then checked against the whole phrase.  Common words are never
looked up, and no place of a phrase is missed, because each has its rarest word.

Longer notices, as they head source files, may be edited.  Their rare words vote
for the place where the notice would start; a place on which half of all its
words agree counts if the notice's short mandatory phrases stand there too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between words once the text is in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A usual notice of a licence and the phrase in it that is mandatory."""

    label: str
    notice: str
    phrase: str


#: The licences that every scan reports.
BASE_TEMPLATES = (
    Template("mit", "released under the mit license", "under the mit license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)
FURTHER_TEMPLATES = (
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2",
             "gnu general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license",
             "gnu lesser general public license"),
    Template("agpl", "licensed under the gnu affero general public license",
             "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0",
             "mozilla public license v 2 0"),
    Template("mpl-2", "subject to the terms of the mozilla public license version 2 0",
             "mozilla public license version 2 0"),
    Template("mpl-1.1", "subject to the mozilla public license version 1 1",
             "mozilla public license version 1 1"),
    Template("boost", "distributed under the boost software license version 1 0",
             "boost software license version 1 0"),
    Template("ofl", "licensed under the sil open font license version 1 1", "sil open font license"),
    Template("unicode", "unicode license agreement data files and software", "unicode license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification",
             "redistribution and use in source and binary forms"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)



@dataclass(frozen=True)
class Notice:
    """A passage of a licence's text or file header, and the phrases it must have."""

    label: str
    text: str
    phrases: tuple[str, ...]


_GNU = "general public license as published by the free software foundation either version"
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                  " and associated documentation files",
           ("permission is hereby granted", "of this software and associated documentation files")),
    Notice("mit", "the above copyright notice and this permission notice shall be included in all copies or"
                  " substantial portions of the software", ("this permission notice shall be included",)),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of"
                       " the license at http www apache org licenses license 2 0", ("apache org licenses license 2 0",)),
    Notice("gpl-3", f"gnu {_GNU} 3", ("gnu general public license", "version 3")),
    Notice("gpl-3", "gnu general public license as published by the free software foundation version 3",
           ("gnu general public license", "version 3")),
    Notice("gpl-2", f"gnu {_GNU} 2", ("gnu general public license", "version 2")),
    Notice("gpl-2", "gnu general public license as published by the free software foundation version 2",
           ("gnu general public license", "version 2")),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           ("creative commons attribution noncommercial",)),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           ("creative commons attribution sharealike",)),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the"
                    " software and accompanying documentation covered by this license",
           ("any person or organization obtaining a copy", "covered by this license")),
    Notice("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software to"
                  " use study copy merge embed modify redistribute", ("a copy of the font software",)),
    Notice("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data"
                      " files and any associated documentation", ("data files and any associated documentation",)),
    Notice("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse"
                  " or promote products derived from this software", ("endorse or promote products derived",)),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def rare_words(docs: DataFrame, words: list[str], text_col: str = "text") -> list[str]:
    """The given words, those in the fewest texts (of the highest IDF) first."""
    wanted = F.array(*[F.lit(word) for word in words])
    counts = (docs.select(F.explode(F.array_intersect(wanted, _words(F.col(text_col)))).alias("word"))
              .groupBy("word").count().collect())
    texts = {row["word"]: row["count"] for row in counts}
    return sorted(words, key=lambda word: (texts.get(word, 0), word))


def _starts(template: Template, rarity: dict[str, int]) -> Column:
    """Where the template's phrase starts, from the places of index words in ``hits``."""
    phrase = template.phrase.split()
    first, second = sorted(range(len(phrase)), key=lambda i: rarity[phrase[i]])[:2]
    whole = ", ".join(f"'{word}'" for word in phrase)
    return F.expr(f"""
        transform(
          filter(hits, i -> get(words, i) = '{phrase[first]}'
                        and get(words, i + ({second - first})) = '{phrase[second]}'
                        and i >= {first}
                        and slice(words, greatest(i - {first - 1}, 1), {len(phrase)}) = array({whole})),
          i -> i - {first})""")


def _anchors(notice: Notice, rarity: dict[str, int]) -> list[int]:
    """Places of the rarest words in a notice: half of its words can't agree without one of them."""
    words = notice.text.split()
    return sorted(range(len(words)), key=lambda i: rarity[words[i]])[:len(words) // 2 + 1]


def _notice_share(notice: Notice, rarity: dict[str, int]) -> Column:
    """The largest share of a notice's words that agree on one start, 0 below half or without its phrases."""
    words = notice.text.split()
    places: dict[str, list[int]] = {}
    for i in _anchors(notice, rarity):
        places.setdefault(words[i], []).append(i)
    starts = " ".join(f"when '{word}' then array({', '.join(f'i - {at}' for at in found)})"
                      for word, found in places.items())
    same = " + ".join(f"if(get(words, at + {i}) <=> '{word}', 1, 0)" for i, word in enumerate(words))
    # A few words more on either side, as edits move what follows them.
    around = f"concat(' ', array_join(slice(words, greatest(at - 3, 1), {len(words) + 8}), ' '), ' ')"
    phrases = " and ".join(f"contains({around}, ' {phrase} ')" for phrase in notice.phrases)
    return F.expr(f"""
        coalesce(array_max(transform(
          flatten(transform(hits, i -> case get(words, i) {starts} else array() end)),
          at -> if(({same}) * 2 >= {len(words)} and {phrases}, {same}, 0))), 0) / {len(words)}D""")


def _agreement(template: Template, starts: str) -> Column:
    """The largest share of the template's notice that stands around one of the starts."""
    notice = template.notice.split()
    before = f" {template.notice} ".index(f" {template.phrase} ")
    offset = len(template.notice[:before].split())
    same = " + ".join(f"if(get(words, at + ({i - offset})) <=> '{word}', 1, 0)"
                      for i, word in enumerate(notice))
    return F.expr(f"coalesce(array_max(transform({starts}, at -> {same})), 0) / {len(notice)}D")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every whole text.

    Returns ``id_col``, n_words, n_base (places of the base licences' phrases),
    first_word and last_word (the smallest and largest word position at which
    one starts, from 0, else null), base_labels and labels (distinct, sorted,
    comma-joined; longer notices count for labels only) and score (how much of the best notice is there word for
    word, 0 to 1).  A-Z count as lower case; words are runs of letters, digits
    and non-ASCII characters.  One row per input row; a null or empty text has
    no words and no labels.  Other columns of ``docs`` are not read.
    """
    templates = BASE_TEMPLATES + FURTHER_TEMPLATES
    ranked = rare_words(docs, sorted({word for t in templates for word in t.phrase.split()}
                               | {word for notice in NOTICES for word in notice.text.split()}), text_col)
    rarity = {word: rank for rank, word in enumerate(ranked)}
    index = sorted({min(t.phrase.split(), key=rarity.__getitem__) for t in templates}
                   | {notice.text.split()[i] for notice in NOTICES for i in _anchors(notice, rarity)})
    listed = ", ".join(f"'{word}'" for word in index)

    split = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    looked_up = split.select("id", "words", F.expr(f"""
        if(size(words) = 0, array(),
           filter(sequence(0, greatest(size(words) - 1, 0)), i -> get(words, i) in ({listed})))""").alias("hits"))
    starts = {t: f"starts_{i}" for i, t in enumerate(templates)}
    shares = {f"share_{i}": notice for i, notice in enumerate(NOTICES)}
    placed = looked_up.select("id", "words", *[_starts(t, rarity).alias(starts[t]) for t in templates],
                              *[_notice_share(notice, rarity).alias(name) for name, notice in shares.items()])
    base = F.concat(*[starts[t] for t in BASE_TEMPLATES])

    def found(among: tuple[Template, ...], noticed: dict[str, Notice]) -> Column:
        labels = [F.when(F.size(starts[t]) > 0, F.lit(t.label)) for t in among]
        labels += [F.when(F.col(name) > 0, F.lit(notice.label)) for name, notice in noticed.items()]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    return placed.select(
        F.col("id").alias(id_col),
        F.size("words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        found(BASE_TEMPLATES, {}).alias("base_labels"),
        found(templates, shares).alias("labels"),
        F.greatest(*[_agreement(t, starts[t]) for t in templates], *shares).alias("score"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
