"""Licence statements in documents, found by ordered signature rules.

A rule is a regular expression over a text's words, a keyword that must begin a
word for the expression to be tried, a label and a priority.  Some rules are
sentences of the licences themselves; the others are combined from licence names and
identifiers and the ways in which texts refer to a licence.  Where detections
overlap, one that lies within another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.columns import once

#: Characters of a word: ASCII letters and digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, whatever else covers them: phrase, label.
BASE_PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

#: Licence names over lower-case words: label, keyword that begins a word of every match, expression.
NAMES = [
    ("bsl-1.0", "boost", "(?:the )?boost (?:software license|software|license)(?: version)?(?: 1 0)?"),
    ("cc-by-3.0", "commons", "creative commons attribution 3 0"),
    ("cc-by-4.0", "commons", "creative commons attribution 4 0"),
    ("ecl-2.0", "educational", "(?:the )?educational community(?: license)?(?: version)? 2 0"),
    ("epl-1.0", "eclipse", "(?:the )?eclipse public license(?: version| v)?(?: 1 0)"),
    ("epl-2.0", "eclipse", "(?:the )?eclipse public license(?: version| v)?(?: 2 0)"),
    ("gfdl-1.3", "documentation", "(?:the )?(?:gnu )?free documentation license(?: version)?(?: 1 3)?"),
    ("agpl-3.0", "affero", "(?:the )?(?:gnu )?affero general public license(?: version| v)?(?: 3)?(?: 0)?"),
    ("gpl-2.0", "general", "(?:the )?(?:gnu )?general public license(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "general", "(?:the )?(?:gnu )?general public license(?: version| v)? 3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:the )?(?:gnu )?lesser general public license(?: version| v)? 2 1"),
    ("lgpl-3.0", "lesser", "(?:the )?(?:gnu )?lesser general public license(?: version| v)? 3(?: 0)?"),
    ("mpl-1.1", "mozilla", "(?:the )?mozilla public license(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", "(?:the )?mozilla public license(?: version| v)? 2 0"),
    ("ms-pl", "microsoft", "(?:the )?microsoft public license"),
    ("odbl-1.0", "database", "(?:the )?open database license(?: version| v)?(?: 1 0)?"),
    ("ofl-1.1", "font", "(?:the )?(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("osl-3.0", "open", "(?:the )?open software license(?: version| v)?(?: 3 0)?"),
    ("psf-2.0", "python", "(?:the )?python software foundation(?: license)?(?: version)?(?: 2)?"),
]

#: Identifiers, abbreviations and short names, with joined versions such as gplv3; written as :data:`NAMES`.
IDENTIFIERS = [
    ("agpl", "agpl", "(?:the )?(?:gnu )?agpl"),
    ("agpl-3.0", "agpl", "(?:the )?(?:gnu )?agpl(?: ?v| version)? ?3(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "(?:the )?apache(?: software)?(?: license)?(?: version| v)?(?: 2| v2)(?: 0)?"),
    ("artistic-2.0", "artistic", "(?:the )?artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:2 clause|two clause|simplified|freebsd) bsd|bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:3 clause|three clause|new|modified|revised) bsd|bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:4 clause|four clause|original) bsd|bsd 4 clause"),
    ("bsl-1.0", "bsl", "(?:the )?bsl(?: ?v| version)? ?1 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "cddl", "(?:the )?cddl(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "ecl", "(?:the )?ecl(?: ?v| version)? ?2 0"),
    ("epl", "epl", "(?:the )?epl"),
    ("epl-1.0", "epl", "(?:the )?epl(?: ?v| version)? ?1(?: 0)?"),
    ("epl-2.0", "epl", "(?:the )?epl(?: ?v| version)? ?2(?: 0)?"),
    ("eupl-1.2", "eupl", "(?:the )?eupl(?: version| v)?(?: 1 2)?"),
    ("gfdl-1.3", "gfdl", "(?:the )?(?:gnu )?gfdl(?: ?v| version)? ?1 3"),
    ("gpl", "gpl", "(?:the )?(?:gnu )?gpl"),
    ("gpl-1.0", "gpl", "(?:the )?(?:gnu )?gpl(?: ?v| version)? ?1(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:the )?(?:gnu )?gpl(?: ?v| version)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:the )?(?:gnu )?gpl(?: ?v| version)? ?3(?: 0)?"),
    ("isc", "isc", "(?:the )?isc"),
    ("lgpl", "lgpl", "(?:the )?(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", "(?:the )?(?:gnu )?lgpl(?: ?v| version)? ?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:the )?(?:gnu )?lgpl(?: ?v| version)? ?2 1"),
    ("lgpl-3.0", "lgpl", "(?:the )?(?:gnu )?lgpl(?: ?v| version)? ?3(?: 0)?"),
    ("mit", "expat", "(?:the )?expat"),
    ("mit", "mit", "(?:the )?mit"),
    ("mpl", "mpl", "(?:the )?mpl"),
    ("mpl-1.1", "mpl", "(?:the )?mpl(?: ?v| version)? ?1 1"),
    ("mpl-2.0", "mpl", "(?:the )?mpl(?: ?v| version)? ?2(?: 0)?"),
    ("ms-pl", "ms", "ms pl"),
    ("odbl-1.0", "odbl", "(?:the )?odbl(?: ?v| version)? ?1 0"),
    ("ofl-1.1", "ofl", "(?:the )?ofl(?: ?v| version)? ?1 1"),
    ("osl-3.0", "osl", "(?:the )?osl(?: ?v| version)? ?3 0"),
    ("postgresql", "postgresql", "(?:the )?postgresql"),
    ("psf-2.0", "psf", "(?:the )?psf(?: ?v| version)? ?2(?: 0)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)?"),
]

#: Sentences of licence texts and of the notices that go with them: label, keyword, expression.
SIGNATURES = [
    ("agpl", "affero", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "perpetual", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "unless", "unless required by applicable law or agreed to in writing software distributed under the license is "
                             "distributed on an as is basis"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "nor the names of its contributors may be used to endorse or promote products derived from"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("bsl-1.0", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                                "software and accompanying documentation"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
    ("epl", "accompanying", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                            "general public license"),
    ("gpl-2.0", "version", "general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3.0", "version", "general public license as published by the free software foundation either version 3 of the license"),
    ("isc", "fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "redistribute", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                             "(?:lesser|library) general public license"),
    ("mit", "charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                      "documentation files"),
    ("mpl-2.0", "source", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license"),
    ("postgresql", "agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("proprietary", "unauthorized", "unauthorized copying of this (?:file|software) via any medium is strictly prohibited"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", "do what the fuck you want to public license"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
]

#: Names that also stand for people and things other than a licence, by keyword.
AMBIGUOUS = frozenset("apache artistic bsd expat isc mit postgresql zlib".split())

#: Ways to refer to a licence: text that must occur, expression around the name, priority, confidence.
FORMS = [
    ("spdx", "spdx license identifier {}(?: only| or later)?", 5, 1.0),
    (" under ", "licen[cs]ed (?:to you )?under (?:the terms of )?(?:an? |the )?{}(?: licen[cs]e)?", 4, 0.95),
    (" under ", "(?:released|distributed|available|published|provided) under (?:the terms of )?(?:an? |the )?{}"
                "(?: licen[cs]e)?", 4, 0.95),
    (" subject to ", "subject to (?:an? |the )?{}(?: licen[cs]e)?", 3, 0.9),
    (" governed by ", "governed by (?:an? |the )?{}(?: licen[cs]e)?", 3, 0.9),
    (" covered by ", "covered by (?:an? |the )?{}(?: licen[cs]e)?", 3, 0.9),
    (" terms of ", "terms of (?:an? |the )?{}(?: licen[cs]e)?", 3, 0.9),
    (" licen", "licen[cs]e (?:is )?{}", 2, 0.8),
    (" licen", "{} licen[cs]e", 1, 0.7),
]

#: Every phrase and form holds one of these, so other texts need no rule at all.  They are looked for in
#: the text as it stands, so none may hold a space.
_GATES = ["licen", "reserved", "cc", "under", "subject", "governed", "covered", "terms", "permission", "redistribution", "purpose",
          "waived", "contributors", "advertising", "unauthorized", "unencumbered", "misrepresented"]

_SIGNATURE_PRIORITY, _SIGNATURE_CONFIDENCE = 6, 1.0

#: Beginnings of forms that don't speak of licences by themselves.
_LOOSE = ("subject to", "governed by", "covered by", "terms of")

_BASE_PRIORITY, _BASE_CONFIDENCE = 0, 0.6

_START, _END = "\x01", "\x02"


def rules() -> list[tuple[str, str, str, str, int, float]]:
    """``(label, keyword, context, expression, priority, confidence)``: signatures, and names in every form they are used in.

    After words such as "covered by", ambiguous names need the word licence.
    """
    needed = lambda form, keyword: form.removesuffix("?") if keyword in AMBIGUOUS and form.startswith(_LOOSE) else form
    return [(label, keyword, " ", text, _SIGNATURE_PRIORITY, _SIGNATURE_CONFIDENCE) for label, keyword, text in SIGNATURES] + [
        (label, keyword, context, needed(form, keyword).format(f"(?:{name})"), priority, confidence)
        for context, form, priority, confidence in FORMS
        for label, keyword, name in (IDENTIFIERS if context == "spdx" else NAMES + IDENTIFIERS)]


def _rule_table() -> Column:
    """The rules of each keyword, so that a text is searched once for each keyword; one constant for the planner."""
    base = [(label, phrase.split()[0], " ", phrase, _BASE_PRIORITY, _BASE_CONFIDENCE, True)
            for phrase, label in BASE_PHRASES]
    groups: dict[str, list[dict]] = {}
    for label, keyword, context, expression, priority, confidence, is_base in [*base, *[(*r, False) for r in rules()]]:
        groups.setdefault(keyword, []).append({"label": label, "context": context, "expression": expression, "priority": priority,
                                               "confidence": confidence, "base": is_base})
    table = [{"keyword": f" {keyword}", "rules": group} for keyword, group in groups.items()]
    return F.from_json(F.lit(json.dumps(table)), "array<struct<keyword: string, rules: array<struct<label: string, context: string, "
                                                 "expression: string, priority: int, confidence: double, base: boolean>>>>")


def _positions(marked: Column, mark: str) -> Column:
    """Numbers of the words that hold ``mark``."""
    # The text starts with a space, so its first word is the second part.
    at = F.transform(F.split(marked, " "), lambda word, i: F.when(F.contains(word, F.lit(mark)), i - 1))
    return F.filter(at, lambda i: i.isNotNull())


def _places(text: Column, rule: Column) -> Column:
    """Where the rule's expression matches whole words of ``text``: first and last word, from 0."""
    def found(marked: Column) -> Column:
        return F.when(F.contains(marked, F.lit(_START)), F.zip_with(
            _positions(marked, _START), _positions(marked, _END), lambda first, last: F.struct(
                rule.label.alias("label"), rule.priority.alias("priority"), rule.confidence.alias("confidence"),
                rule.base.alias("base"), first.alias("first"), last.alias("last")))).otherwise(F.array())

    return once(F.regexp_replace(text, F.concat(F.lit("(?<= )(?:"), rule.expression, F.lit(")(?= )")),
                                 F.lit(f"{_START}$0{_END}")), found)


def _covers(other: Column, one: Column) -> Column:
    """True if ``other`` makes ``one`` redundant: it spans it and ranks higher, or as high and is longer."""
    spans = (other["first"] <= one["first"]) & (other["last"] >= one["last"])
    longer = (other["last"] - other["first"]) > (one["last"] - one["first"])
    return spans & ((other.priority > one.priority) | ((other.priority == one.priority) & longer))


def license_statements(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, detections)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``detections`` holds ``label``, ``priority``, ``confidence``, ``base``, and the
    ``first`` and ``last`` word of each detection that no other one covers; those
    of :data:`BASE_PHRASES` always stay.  Texts without any, null and empty ones
    have an empty array.  Repeated rows each get a row; other columns are ignored.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce("text", F.lit(""))
    folded = F.lower(text)
    gate = F.lit(False)
    for part in _GATES:
        gate = gate | F.contains(folded, F.lit(part))
    words = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(text, F.lit(f"({WORD})"), 1), " "), F.lit(" "))
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(gate, F.translate(words, upper, lower)).alias("words"))
    found = once(F.col("words"), lambda words: F.flatten(F.transform(
        F.filter(F.flatten(F.transform(F.filter(_rule_table(), lambda group: F.contains(words, group.keyword)),
                                       lambda group: group.rules)),
                 lambda rule: F.contains(words, rule.context)), lambda rule: _places(words, rule))))
    kept = once(found, lambda found: F.filter(found, lambda one: one.base | ~F.exists(
        found, lambda other: _covers(other, one))))
    return rows.select("doc_id", "n_words", F.when(F.col("words").isNull(), F.array()).otherwise(kept).alias("detections"))
