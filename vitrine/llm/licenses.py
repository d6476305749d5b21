"""Licence mentions in texts, by an ordered list of signature rules.

One test per keyword tells which rules can match a text at all; the others
don't run. Where detections overlap, one that
lies inside another gives way, and of two with the same place the rule with
the higher priority wins. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import table_path

# A word of letters, digits and everything outside ASCII, and what parts words.
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence families: label, keyword, pattern of the name, versions.
NAMES = (
    ("mit", "mit", r"MIT", ()),
    ("mit", "expat", r"Expat", ()),
    ("mit", "x11", r"X11", ()),
    ("apache", "apache", r"Apache(?: Software)?", ("1.0", "1.1", "2.0")),
    ("gpl", "gnu", r"GNU General Public|GNU GPL", ("1", "1.0", "2", "2.0", "3", "3.0")),
    ("gpl", "gpl", r"GPL", ("1", "1.0", "2", "2.0", "3", "3.0")),
    ("lgpl", "gnu", r"GNU (?:Lesser|Library) General Public|GNU LGPL", ("2", "2.0", "2.1", "3", "3.0")),
    ("lgpl", "lgpl", r"LGPL", ("2", "2.0", "2.1", "3", "3.0")),
    ("agpl", "affero", r"(?:GNU )?Affero General Public", ("1", "1.0", "3", "3.0")),
    ("agpl", "agpl", r"(?:GNU )?AGPL", ("1", "1.0", "3", "3.0")),
    ("gfdl", "gnu", r"GNU Free Documentation", ("1.1", "1.2", "1.3")),
    ("bsd", "bsd", r"(?:New |Simplified |Revised |Modified )?BSD", ("0", "2", "3", "4")),
    ("mpl", "mozilla", r"Mozilla Public", ("1.0", "1.1", "2.0")),
    ("mpl", "mpl", r"MPL", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"Eclipse Public", ("1.0", "2.0")),
    ("epl", "epl", r"EPL", ("1.0", "2.0")),
    ("cddl", "cddl", r"CDDL", ("1.0", "1.1")),
    ("cddl", "distribution", r"Common Development and Distribution", ("1.0", "1.1")),
    ("isc", "isc", r"ISC", ()),
    ("zlib", "zlib", r"zlib(?:/libpng)?", ()),
    ("artistic", "artistic", r"Artistic", ("1.0", "2.0")),
    ("boost", "boost", r"Boost Software", ("1.0",)),
    ("boost", "bsl", r"BSL", ("1.0", "1.1")),
    ("eupl", "european", r"European Union Public", ("1.0", "1.1", "1.2")),
    ("eupl", "eupl", r"EUPL", ("1.0", "1.1", "1.2")),
    ("ofl", "font", r"SIL Open Font", ("1.0", "1.1")),
    ("ofl", "ofl", r"OFL", ("1.0", "1.1")),
    ("osl", "open software", r"Open Software", ("1.0", "2.0", "3.0")),
    ("afl", "academic", r"Academic Free", ("1.2", "2.1", "3.0")),
    ("python", "python", r"Python(?: Software Foundation)?", ("2.0",)),
    ("php", "php", r"PHP", ("3.0", "3.01")),
    ("ruby", "ruby", r"Ruby", ()),
    ("perl", "perl", r"Perl", ("5",)),
    ("postgresql", "postgresql", r"PostgreSQL", ()),
    ("openssl", "openssl", r"OpenSSL", ()),
    ("unlicense", "unlicense", r"Unlicense|The Unlicense", ()),
    ("wtfpl", "wtfpl", r"WTFPL", ("1", "2")),
    ("ms-pl", "microsoft", r"Microsoft Public", ()),
    ("ms-rl", "microsoft", r"Microsoft Reciprocal", ()),
    ("odbl", "database", r"Open (?:Data Commons Open )?Database", ("1.0",)),
    ("cecill", "cecill", r"CeCILL(?:-[BC])?", ("1.0", "2.0", "2.1")),
    ("json", "json", r"JSON", ()),
    ("sspl", "server side", r"Server Side Public", ("1",)),
    ("sspl", "sspl", r"SSPL", ("1",)),
    ("elastic", "elastic", r"Elastic", ("2.0",)),
    ("cc0", "cc0", r"CC0", ("1.0",)),
    ("cc-by-nc-nd", "by-nc-nd", r"CC[ -]BY-NC-ND", ("2.0", "3.0", "4.0")),
    ("cc-by-nc-sa", "by-nc-sa", r"CC[ -]BY-NC-SA", ("2.0", "3.0", "4.0")),
    ("cc-by-nc", "by-nc", r"CC[ -]BY-NC", ("2.0", "3.0", "4.0")),
    ("cc-by-nd", "by-nd", r"CC[ -]BY-ND", ("2.0", "3.0", "4.0")),
    ("cc-by-sa", "by-sa", r"CC[ -]BY-SA", ("2.0", "3.0", "4.0")),
    ("cc-by", "cc-by", r"CC-BY", ("2.0", "3.0", "4.0")),
    ("cc-by", "cc by", r"CC BY", ("2.0", "3.0", "4.0")),
    ("creative-commons", "creative", r"Creative Commons(?: Attribution)?(?:[ -](?:NonCommercial|ShareAlike|NoDerivatives))*", ("2.0", "3.0", "4.0")),
)

# Names of programs too: a version of one is a licence only in a text that speaks of licences.
PROGRAMS = {"python", "php", "perl", "elastic"}

# Sentences that tell a licence by its wording, as words without signs. A longer one that contains another wins.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of data files and any associated documentation"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl", "neither the font software nor any of its individual components"),
    ("ofl", "to stimulate worldwide development of collaborative font projects"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("boost", "solely in the form of machine executable object code generated by a source language processor"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "names of its contributors may be used to endorse or promote products derived from this software"),
    ("bsd", "this software is provided by the copyright holders and contributors as is"),
    ("bsd", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("apache", "terms and conditions for use reproduction and distribution"),
    ("apache", "this product includes software developed by the apache software foundation"),
    ("gpl", "modify it under the terms of the gnu general public license"),
    ("gpl", "the gnu general public license is intended to guarantee your freedom to share and change"),
    ("gpl", "general public license does not permit incorporating your program into proprietary programs"),
    ("gpl", "you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program"),
    ("lgpl", "modify it under the terms of the gnu lesser general public license"),
    ("lgpl", "modify it under the terms of the gnu library general public license"),
    ("lgpl", "we are referring to freedom of use not price"),
    ("lgpl", "contains no derivative of any portion of the library but is designed to work with the library"),
    ("lgpl", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl", "modify it under the terms of the gnu affero general public license"),
    ("agpl", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("agpl", "must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", "modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file"),
    ("mpl", "the contents of this file are subject to the mozilla public license"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("cpl", "the accompanying program is provided under the terms of this common public license"),
    ("cddl", "subject to the terms of the common development and distribution license"),
    ("cddl", "include this cddl header in each file"),
    ("apsl", "subject to the apple public source license"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic", "this license establishes the terms under which a given free software package may be copied"),
    ("artistic", "verbatim copies of the source form of the standard version of this package"),
    ("ruby", "you may make and give away verbatim copies of the source form of the software without restriction"),
    ("eupl", "this european union public licence the eupl applies to the work"),
    ("cecill", "this software is governed by the cecill"),
    ("python", "this license agreement is between the python software foundation"),
    ("python", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("php", "this product includes php software freely available from"),
    ("php", "the name php must not be used to endorse or promote products derived from this software"),
    ("openssl", "software developed by the openssl project for use in the openssl toolkit"),
    ("ijg", "this software is based in part on the work of the independent jpeg group"),
    ("vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("json", "the software shall be used for good not evil"),
    ("mulan", "you can use this software according to the terms and conditions of the mulan"),
    ("ms-rl", "for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file"),
    ("odbl", "is made available under the open database license"),
    ("sspl", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("elastic", "you may not provide the software to third parties as a hosted or managed service"),
    ("busl", "redistribute and make non production use of the licensed work"),
    ("cc0", "has dedicated the work to the public domain by waiving all of his or her rights to the work"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("creative-commons", "this work is licensed under a creative commons"),
    ("creative-commons", "the work as defined below is provided under the terms of this creative commons public license"),
    ("creative-commons", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons"),
    ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "this software is the confidential and proprietary information of"),
    ("proprietary", "you may not reverse engineer decompile or disassemble"),
)

# How identifiers in SPDX tags begin.
SPDX = (
    ("mit", "MIT"), ("apache", "Apache"), ("gpl", "GPL"), ("lgpl", "LGPL"), ("agpl", "AGPL"), ("gfdl", "GFDL"), ("bsd", "BSD"), ("bsd", "0BSD"),
    ("mpl", "MPL"), ("epl", "EPL"), ("cpl", "CPL"), ("cddl", "CDDL"), ("apsl", "APSL"), ("isc", "ISC"), ("zlib", "Zlib"), ("artistic", "Artistic"),
    ("boost", "BSL"), ("busl", "BUSL"), ("eupl", "EUPL"), ("ofl", "OFL"), ("osl", "OSL"), ("afl", "AFL"), ("python", "Python"), ("python", "PSF"),
    ("php", "PHP"), ("ruby", "Ruby"), ("postgresql", "PostgreSQL"), ("openssl", "OpenSSL"), ("unlicense", "Unlicense"), ("wtfpl", "WTFPL"),
    ("ms-pl", "MS-PL"), ("ms-rl", "MS-RL"), ("odbl", "ODbL"), ("cecill", "CECILL"), ("json", "JSON"), ("sspl", "SSPL"), ("elastic", "Elastic"),
    ("ncsa", "NCSA"), ("unicode", "Unicode"), ("hpnd", "HPND"), ("ijg", "IJG"), ("vim", "Vim"), ("beerware", "Beerware"), ("mulan", "MulanPSL"),
    ("cc0", "CC0"), ("cc-by-nc-nd", "CC-BY-NC-ND"), ("cc-by-nc-sa", "CC-BY-NC-SA"), ("cc-by-nc", "CC-BY-NC(?!-[a-z])"),
    ("cc-by-nd", "CC-BY-ND"), ("cc-by-sa", "CC-BY-SA"), ("cc-by", "CC-BY(?!-[a-z])"),
)
# A tag with its first identifier, or the next one of the expression that goes on where the last match ended.
_IDENTIFIER = r"[\w.+:-]*[\w+]"
_SPDX_TAG = (
    r"(?:\bSPDX-License-Identifier:[ \t(]*+|(?!\A)\G[ \t)]++(?:OR|AND)[ \t(]++)"
    + _IDENTIFIER
    + rf"(?:[ \t]++WITH[ \t]++{_IDENTIFIER})?"
)
# The licence that a match of it names.
_SPDX_NAMED = r"(?i)^(?:[^ \t(]*[: \t(]++(?:(?:OR|AND)[ \t(]++)?)?(" + "|".join(sorted((name for _, name in SPDX), key=len, reverse=True)) + r")(?:[-+][\w.+:-]*)?(?:[ \t]+WITH.*)?$"

# Statements that name no licence family.
STATEMENTS = (
    ("proprietary", "all rights", r"\bAll rights reserved\b"),
    ("proprietary", "proprietary", r"\bproprietary (?:and confidential|licen[cs]e|software)\b"),
    ("public-domain", "public domain", r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain\b"),
    ("copyright", "copyright", r"\bCopyright (?:\(c\)|©)? ?\d{4}\b"),
)


def rules() -> list[tuple[int, str, str, str, str]]:
    """Priority, label, two keywords and pattern of every rule: the more exact its form, the higher it ranks.

    Whatever a pattern matches contains the first keyword. The second one has
    to stand somewhere in the text; it may be empty.
    """
    found = []
    for label, keyword, name, versions in NAMES:
        name = f"(?:{name})"
        forms = [(3, rf"\b{name} Licen[cs]e\b"), (2, rf"\blicen[cs]ed under (?:the )?{name}\b"), (1, rf"\b{name}[ -]licen[cs]ed\b")]
        found += [(priority, label, keyword, "licen", form) for priority, form in forms]
        if versions:
            version = "|".join(v.replace(".", "[.]") for v in versions)
            form = rf"\b{name}(?: Licen[cs]e)?,? ?-?(?:version |v\.? ?)?(?:{version})(?![\w.]*\d)"
            found.append((5, label, keyword, "licen" if label in PROGRAMS else "", form))
    for label, sentence in SENTENCES:
        # Signs, line breaks and comment marks may stand between the words.
        words = sentence.split()
        found.append((5, label, max(words, key=len), "", r"\b" + r"[\W_]+".join(words) + r"\b"))
    found.append((5, "spdx", "spdx", "", _SPDX_TAG))
    found += [(0, label, keyword, "", form) for label, keyword, form in STATEMENTS]
    return [(*rule, "(?i)" + form) for *rule, form in found]


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every row of ``documents``."""
    return detect(spark.read.parquet(table_path(root, "documents"))).drop("detections")


def detect(docs: DataFrame) -> DataFrame:
    """Find licence mentions in ``docs (doc_id, text)``; one row per input row.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and
    ``last_word`` are where the first and the last start, in words from 0.
    ``labels`` adds what the rules find; ``detections`` lists their label,
    start and length in characters. ``score`` grows with the rank of the best
    rule. A null text counts as empty.
    """
    phrases = "|".join(_GAP.join(p.split()) for p in PHRASES)
    phrase = rf"(?i)(?<!{_LETTER})(?:{phrases})(?!{_LETTER})"
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    words = lambda c: F.regexp_count(c, F.lit(_LETTER + "+")).cast("long")
    places = F.when(text.rlike(r"(?i)license"), F.regexp_extract_all(text, F.lit(phrase), F.lit(0)))
    counted = texts.withColumn("places", F.coalesce(places, F.array().cast("array<string>")))
    some = F.size("places") > 0
    before = lambda greedy: F.regexp_extract(text, rf"(?s)^(.*{greedy}){phrase}", 1)
    base = F.array_distinct(F.transform("places", lambda p: _label(p)))
    counted = counted.select(
        "row",
        "doc_id",
        words(text).alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.when(some, words(before("?"))).alias("first_word"),
        F.when(some, words(before(""))).alias("last_word"),
        base.alias("base"),
        _detections(text).alias("found"),
    )
    return _suppress(counted)


def _label(place: Column) -> Column:
    low = F.lower(place)
    return F.coalesce(*(F.when(low.startswith(p.split()[0]), F.lit(label)) for p, label in PHRASES.items()))


def _detections(text: Column) -> Column:
    """All places of the rules whose keywords the text has, as structs.

    ``n`` counts a rule's places, and ``gap`` is the text between one and the one before it.
    """
    names = ("rule", "priority", "label", "keyword", "context", "pattern")
    known = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, (i, *rule)))) for i, rule in enumerate(rules())))
    keywords = F.array(*(F.lit(k) for k in sorted({k for rule in rules() for k in rule[2:4]})))
    spdx = F.create_map(*(F.lit(x) for label, name in SPDX for x in (name.split("(")[0].lower(), label)))

    def places(rule: Column) -> Column:
        gaps = F.transform(F.split(text, rule["pattern"], -1), F.length)
        named = lambda hit: F.when(rule["label"] == "spdx", F.coalesce(spdx[F.lower(F.regexp_extract(hit, _SPDX_NAMED, 1))], F.lit("spdx"))).otherwise(rule["label"])
        return once(
            gaps,
            lambda gaps: F.transform(
                F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
                lambda hit, i: F.struct(
                    rule["rule"].alias("rule"),
                    i.alias("n"),
                    gaps[i].alias("gap"),
                    F.length(hit).alias("size"),
                    rule["priority"].alias("priority"),
                    named(hit).alias("label"),
                ),
            ),
        )

    # A value bound by transform is computed once a text, not once a rule.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    has = once(F.lower(text), lambda low: F.filter(keywords, lambda k: F.contains(low, k)))
    able = lambda has: F.filter(known, lambda r: F.array_contains(has, r["keyword"]) & F.array_contains(has, r["context"]))
    return once(has, lambda has: F.flatten(F.transform(able(has), places)))


def _suppress(counted: DataFrame) -> DataFrame:
    """Drop detections inside others, then gather what is left of each text."""
    each = counted.select("*", F.explode_outer("found").alias("hit")).drop("found").repartition("row")
    so_far = Window.partitionBy("row", "hit.rule").orderBy("hit.n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("hit.gap") + F.col("hit.size")).over(so_far).cast("int")
    each = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("hit.size"))
    order = [F.col("start"), F.desc("end"), F.desc("hit.priority"), F.col("hit.label")]
    earlier = Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end").over(earlier)
    place = F.struct("start", "hit.size", "hit.priority", "hit.label")
    kept = each.withColumn("hit", F.when(F.col("end").isNotNull() & (reach.isNull() | (F.col("end") > reach)), place))
    same = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    rows = kept.groupBy("row").agg(*(F.first(c).alias(c) for c in same), F.array_sort(F.collect_list("hit")).alias("detections"))
    labels = F.array_sort(F.array_union("base", F.transform("detections", lambda h: h["label"])))
    best = F.greatest(F.array_max(F.transform("detections", lambda h: h["priority"])), F.when(F.col("n_base") > 0, F.lit(3)))
    return rows.select(
        *same[:-1],
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce((best + 1) / F.lit(6.0), F.lit(0.0)).alias("score"),
        F.transform("detections", lambda h: F.struct(h["label"].alias("label"), h["start"].alias("start"), h["size"].alias("size"))).alias("detections"),
    )
