"""Licence recognition by sentence rules, in DataFrame functions only.

A text is cut into sentences, each reduced to lower-case words, so that wrapped
lines and comment marks do not matter. Known licence sentences and references
have identifiers; the text becomes the sequence of all identifiers found in its
sentences. SPDX tags are read by their own identifiers. Ordered rules then name the licence of each stretch of the
sequence: the first rule that matches takes its sentences away, so a full
licence text is not reported again by the rule for a mere reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.sources.tables import read_table

# A GNU licence's name, words up to the next such name, and the words that allow later versions.
GPL = r"(?<!affero )(?<!lesser )(?<!library )\bgeneral public license\b"
UP_TO_NEXT = r"(?:(?!general public license).)*?"
LATER = r"\bor (at your option )?any later version\b"

# Patterns of normalised licence sentences (lower-case words, single spaces) by identifier. All that match count, so each
# leaves out what a more specific one covers.
SENTENCES = {
    "ApacheGrant": r"\blicensed under the apache license version 2 0 the license\b",
    "ApacheUse": r"\byou may not use this file except in compliance with the license\b",
    "ApacheCopy": r"\byou may obtain a copy of the license at",
    "ApacheBasis": r"\bunless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    "ApacheTerms": r"\bsee the license for the specific language governing permissions and limitations under the license\b",
    "ApacheRef": r"(?<!licensed under the )\bapache license version 2 0\b|\bapache license version 2 0\b(?! the license\b)|\bapache 2 0 license\b|\bapache license 2 0\b",
    "MITGrant": r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software",
    "MITNotice": r"\bthe above copyright notice and this permission notice shall be included in all copies",
    "MITDisclaimer": r"\bthe software is provided as is without warranty of any kind",
    "MITLiability": r"\bin no event shall the authors or copyright holders be liable",
    "MITRef": r"\bmit license\b",
    "ISCGrant": r"\bpermission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "BSDGrant": r"\bredistribution and use in source and binary forms with or without modification are permitted",
    "BSDSource": r"\b(1 )?redistributions of source code must retain the above copyright notice",
    "BSDBinary": r"\b(2 )?redistributions in binary form must reproduce the above copyright notice",
    "BSDEndorse": r"\b(3 )?neither the name of .* may be used to endorse or promote products",
    "BSDRef": r"\bbsd (2|3) clause\b|\bbsd license\b",
    "AGPL3": r"\baffero general public license\b",
    "LGPL": r"\b(lesser|library) general public license\b",
    "GPL3Later": GPL + UP_TO_NEXT + r"\bversion 3\b" + UP_TO_NEXT + LATER,
    "GPL2Later": GPL + UP_TO_NEXT + r"\bversion 2\b" + UP_TO_NEXT + LATER,
    "GPL3": GPL + UP_TO_NEXT + r"\b(version |v)3\b(?!" + UP_TO_NEXT + LATER + ")",
    "GPL2": GPL + UP_TO_NEXT + r"\b(version |v)2\b(?!" + UP_TO_NEXT + LATER + ")",
    "GPLAny": GPL + "(?!" + UP_TO_NEXT + r"\b(version |v)[23]\b)",
    "MPL2": r"\bmozilla public license\b.*\b2 0\b",
    "CCBYNCSA": r"\b(cc by nc sa|attribution noncommercial sharealike)\b",
    "CCBYNCND": r"\b(cc by nc nd|attribution noncommercial noderivatives)\b",
    "CCBYNC": r"\b(cc by nc|attribution noncommercial)\b(?! (sa|nd|sharealike|noderivatives)\b)",
    "CCBYSA": r"\b(cc by sa|attribution sharealike)\b",
    "CCBYND": r"\b(cc by nd|attribution noderivatives)\b",
    "CCBY": r"\b(cc by|creative commons attribution)\b(?! (nc|sa|nd|noncommercial|sharealike|noderivatives)\b)",
    "CC0": r"\bcc0\b|\bcreative commons zero\b",
    "Unlicense": r"\bthis is free and unencumbered software released into the public domain\b",
    "AllRights": r"\ball rights reserved\b",
}

# Titles of whole licence texts, and the sentences that such texts end with. All between the two belongs to that text,
# also where it speaks of other licences.
TITLES = {
    "GPL-1.0": r"\bgnu general public license version 1 february 1989\b",
    "GPL-2.0": r"\bgnu general public license version 2 june 1991\b",
    "GPL-3.0": r"\bgnu general public license version 3 29 june 2007\b",
    "AGPL-3.0": r"\bgnu affero general public license version 3 19 november 2007\b",
    "LGPL": r"\bgnu (library|lesser) general public license version (2 june 1991|2 1 february 1999|3 29 june 2007)\b",
    "GFDL-1.2": r"\bgnu free documentation license version 1 2 november 2002\b",
    "GFDL-1.3": r"\bgnu free documentation license version 1 3 3 november 2008\b",
    "MPL-1.1": r"^mozilla public license version 1 1$",
    "MPL-2.0": r"^mozilla public license version 2 0$",
    "Artistic": r"^the artistic license( preamble)?$",
}
TEXT_END = (r"(?<=general public license )(instead of this license|to permit their use in free software)$|^that s all there is to it$"
            r"|\bauthorization for you to choose that version for the library$|\boriginal code source code for your modifications\b"
            r"|\bincompatible with secondary licenses as defined by the mozilla public license\b"
            r"|\bthis package is provided as is and without any express or implied warranties\b"
            r"|\bfor more information on this and how to apply and follow the gnu agpl see\b")
SENTENCES |= {f"Title-{name}": p for name, p in TITLES.items()} | {"TextEnd": TEXT_END}

# Licences by their normalised names in SPDX tags.
TAGS = {
    "Apache-2.0": r"apache 2 0", "MIT": r"mit(?! 0\b)", "ISC": r"isc", "BSD-3-Clause": r"bsd 3 clause", "BSD-2-Clause": r"bsd 2 clause",
    "AGPL-3.0": r"agpl 3 0", "LGPL": r"lgpl [23] [01]", "GPL-3.0-or-later": r"gpl 3 0 or later", "GPL-2.0-or-later": r"gpl 2 0 or later",
    "GPL-3.0": r"gpl 3 0(?! or later\b)", "GPL-2.0": r"gpl 2 0(?! or later\b)", "MPL-2.0": r"mpl 2 0", "CC-BY-NC-SA": r"cc by nc sa",
    "CC-BY-NC-ND": r"cc by nc nd", "CC-BY-NC": r"cc by nc(?! (sa|nd)\b)", "CC-BY-SA": r"cc by sa", "CC-BY-ND": r"cc by nd",
    "CC-BY": r"cc by(?! (nc|sa|nd)\b)", "CC0-1.0": r"cc0 1 0", "Unlicense": r"unlicense",
}
TAG = "spdx license identifier "

# Ordered rules: a sequence of sentence identifiers and the licence it stands for.
RULES = [
    ("ApacheGrant ApacheUse ApacheCopy ApacheBasis ApacheTerms", "Apache-2.0"),
    ("MITGrant MITNotice MITDisclaimer MITLiability", "MIT"),
    ("MITGrant MITNotice MITDisclaimer", "MIT"),
    ("ISCGrant", "ISC"),
    ("AllRights BSDGrant BSDSource BSDBinary BSDEndorse", "BSD-3-Clause"),
    ("AllRights BSDGrant BSDSource BSDBinary", "BSD-2-Clause"),
    ("BSDGrant BSDSource BSDBinary BSDEndorse", "BSD-3-Clause"),
    ("BSDGrant BSDSource BSDBinary", "BSD-2-Clause"),
    ("MITGrant", "MIT"),
    ("BSDGrant", "BSD"),
    ("ApacheGrant", "Apache-2.0"),
    ("ApacheRef", "Apache-2.0"),
    ("MITRef", "MIT"),
    ("BSDRef", "BSD"),
    ("AGPL3", "AGPL-3.0"),
    ("LGPL", "LGPL"),
    ("GPL3Later", "GPL-3.0-or-later"),
    ("GPL2Later", "GPL-2.0-or-later"),
    ("GPL3", "GPL-3.0"),
    ("GPL2", "GPL-2.0"),
    ("GPLAny", "GPL"),
    ("MPL2", "MPL-2.0"),
    ("CCBYNCSA", "CC-BY-NC-SA"),
    ("CCBYNCND", "CC-BY-NC-ND"),
    ("CCBYNC", "CC-BY-NC"),
    ("CCBYSA", "CC-BY-SA"),
    ("CCBYND", "CC-BY-ND"),
    ("CCBY", "CC-BY"),
    ("CC0", "CC0-1.0"),
    ("Unlicense", "Unlicense"),
    ("AllRights", "All-Rights-Reserved"),
    *[(f"Tag-{name}", name) for name in TAGS],
    *[(f"Title-{name}", name) for name in TITLES],
]

# A text without any of these holds no known sentence, so its sentences need no look.
HINT = (r"(?i)licen[cs]e|rights\s+reserved|permission|redistribution|creative\s+commons|noncommercial|\bcc0\b|\bcc[ -]by\b"
        r"|attribution|copyright|public\s+domain|software\s+is\s+provided")
# Sentences end at their marks, at lines without letters or digits, and around the line of an SPDX tag.
SENTENCE_END = (r"\n(?:[^\p{L}\p{N}\n]*\n)+|(?<=[.!?:;])(?<!(?i:identifier):)\s+|(?=(?i:SPDX-License-Identifier:))"
                r"|\n(?<=(?i:SPDX-License-Identifier:)[^\n]{1,300}\n)")


def _sentences(text: Column) -> Column:
    def words(sentence: Column) -> Column:
        return F.trim(F.lower(F.regexp_replace(F.regexp_replace(sentence, r"(?<=\.[0-9])\+", " or later"), "[^A-Za-z0-9]+", " ")))

    return F.filter(F.transform(F.split(text, SENTENCE_END), words), lambda s: s != "")


def _identifiers(sentence: Column) -> Column:
    """All identifiers of a sentence in the order of their places."""
    def found(patterns: dict[str, str]) -> Column:
        places = F.array(*[F.struct(F.regexp_instr(sentence, F.lit(p)).alias("place"), F.lit(name).alias("name"))
                           for name, p in patterns.items()])
        return F.transform(F.array_sort(F.filter(places, lambda x: x["place"] > 0)), lambda x: x["name"])

    known = F.when(sentence.startswith(TAG), found({f"Tag-{name}": rf"\b{p}\b" for name, p in TAGS.items()})).otherwise(
        found(SENTENCES))
    unknown = F.when(sentence.rlike(r"\blicen[cs]ed?\b"), F.array(F.lit("Unknown"))).otherwise(F.array().cast("array<string>"))
    return F.transform(F.array(known), lambda k: F.when(F.size(k) > 0, k).otherwise(unknown))[0]


def _without_whole_texts(sequence: Column) -> Column:
    """Take whole licence texts, from title to end, out of a sequence; return the rest and their licences."""
    marked = F.replace(F.replace(sequence, F.lit("|Title-"), F.lit("<")), F.lit("|TextEnd|"), F.lit(">"))
    whole = r"<([^|<>]+)\|[^<>]*>"

    def taken(m: Column) -> Column:
        rest = F.replace(F.regexp_replace(m, whole, "#"), F.lit("<"), F.lit("|Title-"))
        return F.struct(rest.alias("rest"), F.regexp_extract_all(m, F.lit(whole), F.lit(1)).alias("licenses"))
    return F.transform(F.array(marked), taken)[0]


def _apply_rules(identifiers: Column) -> Column:
    """Fold the ordered rules over the identifier sequence, written as ``|A||B|``, once whole texts are taken out."""
    rules = F.array(*[F.struct(F.lit("|" + "||".join(s.split()) + "|").alias("sequence"), F.lit(name).alias("license"))
                      for s, name in RULES])
    start = _without_whole_texts(F.concat_ws("", F.transform(identifiers, lambda i: F.concat(F.lit("|"), i, F.lit("|")))))

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["sequence"])
        return F.struct(F.when(hit, F.replace(state["rest"], rule["sequence"], F.lit("#"))).otherwise(state["rest"]).alias("rest"),
                        F.when(hit, F.array_append(state["licenses"], rule["license"])).otherwise(state["licenses"]).alias("licenses"))

    return F.aggregate(rules, start, step, lambda state: F.array_distinct(state["licenses"]))


def with_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to each row.

    ``license_sentences`` lists the identifiers of licence sentences in the
    order of the text, ``Unknown`` for one that speaks of a licence but is not
    known. ``licenses`` lists each recognised licence once: those with their whole
    text first, then the others in rule order. Both
    are empty for null texts and texts without such sentences.
    """
    text = F.col(text_col)
    none = F.array().cast("array<string>")
    found = F.when(text.rlike(HINT), F.flatten(F.transform(_sentences(text), _identifiers)))
    marked = docs.withColumn("license_sentences", F.coalesce(found, none))
    return marked.withColumn("licenses", F.when(F.size("license_sentences") > 0, _apply_rules(F.col("license_sentences")))
                             .otherwise(none))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return with_licenses(docs).select("doc_id", "licenses", "license_sentences")
