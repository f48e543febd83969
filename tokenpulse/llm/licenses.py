"""Licence notices in texts, recognised from their sentences.

Each known sentence has an identifier, and each licence rule is an ordered list
of identifiers. A text's sentences are normalised, mapped to identifiers, and
the resulting sequence is searched for the rules. All of it is column
expressions that run inside the scan's own stage, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Versions of the licences that have several, as they stand in normalised sentences.
APACHE, GPL, CC = ("1", "1.1", "2"), ("1", "2", "3"), ("1", "2", "2.1", "2.5", "3", "4")
# Licences of the GNU family: the word in their long name, and their versions.
GNU = {"GPL": ("", GPL), "LGPL": ("lesser ", ("2.1", "3")), "AGPL": ("affero ", ("3",))}
# Kinds of Creative Commons licences: short name, and words of the long name.
CC_KINDS = {"by": "attribution", "by-nc": "attribution noncommercial", "by-sa": "attribution sharealike"}
CC_AREAS = ("international", "unported", "generic")

# Known licence sentences: lower case, letters and version numbers only, without ".0" at a number's end.
# Texts are also split after ":" and ";", so a sentence with such a sign is listed in its parts.
SENTENCES = {
    **{f"apache-{v}-notice": f"licensed under the apache license version {v}" for v in APACHE},
    "apache-you-may-not": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at http www apache org licenses license 2",
    "apache-2-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    **{f"{k.lower()}-{v}-notice": f"this work is licensed under the gnu {name}general public license version {v}" for k, (name, versions) in GNU.items() for v in versions},
    "gpl-free": "this program is free software",
    "lgpl-free": "this library is free software",
    # Some headers have a semicolon before "either version", which makes two sentences of the terms.
    **{f"{k.lower()}-terms": f"you can redistribute it and or modify it under the terms of the gnu {name}general public license as published by the free software foundation" for k, (name, _) in GNU.items()},
    **{f"gnu-{v}-or-later": f"either version {v} of the license or at your option any later version" for v in (*GPL, "2.1")},
    **{f"{k.lower()}-{v}-terms": f"you can redistribute it and or modify it under the terms of the gnu {name}general public license as published by the free software foundation either version {v} of the license or at your option any later version" for k, (name, versions) in GNU.items() for v in versions},
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "lgpl-hope": "this library is distributed in the hope that it will be useful but without any warranty",
    "gpl-warranty": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    **{f"cc-{kind}-{v}": f"licensed under cc {kind.replace('-', ' ')} {v}" for kind in CC_KINDS for v in CC},
    **{f"cc-{kind}-{v}-{area}": f"this work is licensed under a creative commons {name} {v} {area} license"
       for kind, name in CC_KINDS.items() for v in CC for area in CC_AREAS},
    # The full stop of "v. 2.0" ends the sentence.
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v",
    **{f"mpl-2-copy-{scheme}": f"if a copy of the mpl was not distributed with this file you can obtain one at {scheme} mozilla org mpl 2" for scheme in ("http", "https")},
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "all-rights": "all rights reserved",
}


def _name(licence: str, version: str) -> str:
    """A licence's identifier, whose version always has two numbers."""
    return f"{licence}-{version if '.' in version else version + '.0'}"


# Licence rules: sentences that follow one another among a text's known sentences.
RULES = [
    *((_name("Apache", v), [f"apache-{v}-notice"]) for v in APACHE),
    ("Apache-2.0", ["apache-you-may-not", "apache-2-copy"]),
    ("Apache-2.0", ["apache-you-may-not", "apache-2-as-is"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice-kept"]),
    *((_name(k, v), ids) for k, (_, versions) in GNU.items() for v in versions
      for ids in ([f"{k.lower()}-{v}-notice"], [f"{k.lower()}-{v}-terms"], [f"{k.lower()}-terms", f"gnu-{v}-or-later"])),
    ("BSD", ["bsd-grant", "bsd-source"]),
    *((_name(f"CC-{kind.upper()}", v), [f"cc-{kind}-{v}{area}"])
      for kind in CC_KINDS for v in CC for area in ("", *(f"-{a}" for a in CC_AREAS))),
    *(("MPL-2.0", ["mpl-notice", f"mpl-2-copy-{scheme}"]) for scheme in ("http", "https")),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense"]),
    ("All-rights-reserved", ["all-rights"]),
]

# Signs that start a comment line in source files, with the space around them.
COMMENT_SIGNS = r"(?m)^[ \t]*(?:/{2,}|/?\*+/?|#+|;+|%+|--+|<!--)[ \t]*"


def hint_words(sentences: dict[str, str]) -> list[str]:
    """A few words of which every sentence holds at least one.

    A text without any of them holds no known sentence and needs no further work.
    Words of seven letters or more come first, as short ones are in every text.
    """
    left, hints = set(sentences.values()), []
    while left:
        found = Counter()
        for s in left:
            words = [w for w in s.split() if w.isalpha()] or [s]
            found.update({w for w in words if len(w) >= 7} or {max(words, key=len)})
        hints.append(min(found, key=lambda w: (-found[w], w)))
        left = {s for s in left if hints[-1] not in s}
    return hints


def _normalised(text: str) -> str:
    """SQL for a sentence in the form of SENTENCES."""
    short = rf"regexp_replace(lower({text}), '(?<=[0-9])([.]0+)+(?![.]?[0-9])', '')"
    return rf"trim(regexp_replace({short}, '([^\\p{{L}}0-9.]|[.](?![0-9])|(?<![0-9])[.])+', ' '))"


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: dict[str, str] = SENTENCES, rules: list = RULES) -> DataFrame:
    """``(id_col, licenses, sentence_ids)`` for every row.

    ``licenses`` holds the sorted names of all rules found, ``sentence_ids`` the
    known sentences in text order. Sentences end at ``.``, ``!``, ``?``, ``:``
    or ``;`` before white space, or at an empty line. Since notices also stand
    on lines of their own between text without full stops, single lines count
    as sentences too; a sentence that is found both ways is listed once.
    Signs that mark a line as a comment are no part of its text.

    Null and empty texts and texts without a known sentence have empty lists.
    Repeated rows each get their result; extra columns are ignored.
    """
    literal = lambda s: "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    known = "map(" + ", ".join(f"{literal(s)}, {literal(i)}" for i, s in sentences.items()) + ")"
    listed = "array(" + ", ".join(
        f"struct({literal(name)} AS name, {literal('|' + '||'.join(ids) + '|')} AS ids)" for name, ids in rules) + ")"
    # Line ends inside a sentence are wrapping; positions keep both readings in text order.
    ids_of = lambda parts: f"filter(transform({parts}, s -> element_at({known}, {_normalised('s')})), x -> x IS NOT NULL)"

    flow = ids_of(r"split(text, '(?<=[.!?:;])\\s+|\\n\\s*\\n')")
    lines = ids_of(r"split(text, '\\n')")
    text = F.col(text_col).cast("string")
    hinted = F.lower(text).rlike("|".join(re.escape(w) for w in hint_words(sentences)) or "(?!)")
    found = docs.select(F.col(id_col), F.when(hinted, F.regexp_replace(text, COMMENT_SIGNS, "")).alias("text")) \
        .withColumn("flow", F.expr(flow)) \
        .withColumn("lines", F.expr(lines)) \
        .withColumn("sentence_ids", F.expr("concat(coalesce(flow, array()), array_except(coalesce(lines, array()), coalesce(flow, array())))"))
    sequence = lambda c: f"concat('|', array_join(coalesce({c}, array()), '||'), '|')"
    return found.select(
        id_col,
        F.expr(f"array_sort(array_distinct(transform(filter({listed}, r -> contains({sequence('flow')}, r.ids) "
               f"OR contains({sequence('lines')}, r.ids)), r -> r.name)))").alias("licenses"),
        "sentence_ids")

