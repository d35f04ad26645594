"""Licences recognised by their sentences.

A text is normalised to plain lower-case words, with wrapped lines joined.
Known licence sentences get an identifier each; the identifiers, in the order
in which they stand in the text, are then matched with rules that name a
licence by a sequence of them, longer rules first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.words import slices

# What may stand before "licensed under": a sentence or line that starts there, or "is" or "are".
_LEAD = r"(?:\A|(?<=[\n\f(])|(?<=[.!?;:,)-] )|(?<=\bis )|(?<=\bare ))"
_GPL_FREE = (r"is free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu general public "
             r"license,?(?: as published by the free software foundation[,;]?)?(?: either)? version ")
# Identifiers and the normalised words each stands for.
SENTENCES = {
    "apache-2": r"(?:" + _LEAD + r"licensed|licenses this file to you) under the apache license,? version 2\.0"
                r"(?: \(the license\))?",
    "apache-use": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at:? <?https?://www\.apache\.org/licenses/license-2\.0",
    "apache-as-is": r"unless required by applicable law or agreed to in writing,? software distributed under the "
                    r"license is distributed on an as is basis,? without warranties or conditions of any kind,? "
                    r"either express or implied",
    "mit-name": _LEAD + r"(?:released|licensed) under the (?:terms of the )?mit license",
    "mit-grant": r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or "
                  r"substantial portions of the software",
    "bsd-grant": r"redistribution and use in source and binary forms,? with or without modification,? are permitted "
                 r"provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the name of .{1,300}? may be used to endorse or promote products",
    "gpl-2": _LEAD + r"licensed under the gnu general public license,? version 2(?:\.0)?",
    "gpl-3": _LEAD + r"licensed under the gnu general public license,? version 3(?:\.0)?",
    "gpl-2-free": _GPL_FREE + "2",
    "gpl-free": _GPL_FREE + "3",
    "or-later": r"(?:\(?at your option\)?,? any later version|or any later version|(?<=\d )or later)",
    "cc-by": _LEAD + r"licensed under (?:an? |the )?(?:cc|creative commons)[ -](?:by|attribution)[ -]4\.0",
    "cc-by-sa": _LEAD + r"licensed under (?:an? |the )?(?:cc|creative commons)[ -](?:by-sa|attribution-sharealike)[ -]4\.0",
    "cc-by-nc": _LEAD + r"licensed under (?:an? |the )?(?:cc|creative commons)[ -](?:by-nc|attribution-noncommercial)[ -]4\.0",
    "mpl-2": r"this source code form is subject to the terms of the mozilla public license,? v\. 2\.0",
}
# Licences and the sentence sequences that mean them.
RULES = [
    ("Apache-2.0", ("apache-2", "apache-use", "apache-copy", "apache-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-or-later", ("gpl-3", "or-later")), ("GPL-3.0-or-later", ("gpl-free", "or-later")),
    ("GPL-2.0-or-later", ("gpl-2", "or-later")), ("GPL-2.0-or-later", ("gpl-2-free", "or-later")),
    ("Apache-2.0", ("apache-2",)), ("MIT", ("mit-name",)), ("MIT", ("mit-grant",)),
    ("GPL-2.0-only", ("gpl-2",)), ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2-free",)), ("GPL-3.0-only", ("gpl-free",)),
    ("CC-BY-4.0", ("cc-by",)), ("CC-BY-SA-4.0", ("cc-by-sa",)), ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("MPL-2.0", ("mpl-2",)),
]
# What a sentence about licences mentions.
_HINT = (r"(?i)licen[sc]e|redistribut|permission\s+notice|permission\s+is\s+hereby|may\s+be\s+used\s+to\s+endorse|"
         r"any\s+later\s+version|either\s+version")
# A blank line, or an end mark that does not follow a single letter as in "v. 2.0".
_ENDS = re.compile(r"\f|(?<!\b[a-z])[.!?]\s")
_KNOWN = re.compile("|".join(f"(?P<s{i}>{s})" for i, s in enumerate(SENTENCES.values())).replace(" ", r"\s")
                    .join(("(?:", r")(?!\w|\.\d)")), re.S)
_NAMES = list(SENTENCES)


def normalise(text: str) -> str:
    """Lower case, without quotes, emphasis and comment marks, one separator between words.

    That is a form feed for a blank line, a line feed for a line that starts
    with a capital or digit and so may be a sentence of its own, and else a
    space.
    """
    parts, blank = [], False
    for line in text.splitlines():
        line = " ".join(re.sub(r"[\"“”'`*\[]", "", line.strip(" \t/*#;%!<>|-")).split()).replace(" ,", ",")
        if line:
            parts += ["\f" if blank else "\n" if line[0].isupper() or line[0].isdigit() else " ", line]
        blank = not line
    return "".join(parts[1:]).lower()


def recognise(text: str) -> tuple[list[str], list[str], int]:
    """(licences, sentence identifiers, other sentences on licences) of a text."""
    text = normalise(text)
    matches = list(_KNOWN.finditer(text))
    found = [_NAMES[int(m.lastgroup[1:])] for m in matches]
    others, start, known = 0, 0, 0
    for end in [*(m.end() for m in _ENDS.finditer(text)), len(text)]:
        while known < len(matches) and matches[known].end() <= start:
            known += 1
        if known == len(matches) or matches[known].start() >= end:
            others += re.search(_HINT, text[start:end]) is not None
        start = end
    licences, at = [], 0
    while at < len(found):
        name, size = max(((n, len(r)) for n, r in RULES if tuple(found[at: at + len(r)]) == r),
                         key=lambda x: x[1], default=(None, 1))
        if name and name not in licences:
            licences.append(name)
        others += size if name is None else 0
        at += size
    return licences, found, others


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hits = pc.fill_null(pc.match_substring_regex(batch.column("text"), _HINT), False)
        found = [recognise(t.as_py()) if h else ([], [], 0) for t, h in zip(batch.column("text"), hits.to_pylist())]
        names = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array([f[i] for f in found], kind) for i, kind in enumerate((names, names, pa.int32())))],
            ["row", "licences", "sentences", "unknown"])


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text but with the ``licences`` it names in order of
    appearance, the identifiers of its licence ``sentences``, and the number of
    ``unknown`` ones: sentences on licences that no identifier or rule covers.

    Null and empty texts have none.  Columns of these names are replaced.
    """
    docs = docs.drop("licences", "sentences", "unknown")
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"),
                       F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    done = rows.mapInArrow(_scan, f"row {kind}, licences array<string>, sentences array<string>, unknown int")
    return done.select(*[F.col(f"row.`{c}`") for c in others], "licences", "sentences", "unknown")
